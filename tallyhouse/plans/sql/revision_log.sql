SELECT vector_id, date_key, batch_id, old_value, value AS new_value,
    old_release_time, release_time AS new_release_time
FROM changes
WHERE is_revision

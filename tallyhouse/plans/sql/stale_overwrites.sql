SELECT vector_id, ref_period, batch_id, value, release_time,
    max(release_time) OVER (PARTITION BY vector_id, ref_period ORDER BY batch_id) AS newest_seen,
    value IS DISTINCT FROM old_value AS value_changed, is_last AS is_current
FROM versions
QUALIFY release_time < newest_seen

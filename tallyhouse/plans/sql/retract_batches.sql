WITH retracted AS (
    SELECT batch_id FROM ledger WHERE started_utc >= '2025-05-15' AND started_utc < '2025-06-15'
),
touched AS (
    SELECT vector_id, date_key, last(value ORDER BY batch_id) AS old_value
    FROM versions GROUP BY ALL HAVING bool_or(batch_id IN (FROM retracted))
),
remaining_changes AS (
    SELECT vector_id, date_key, batch_id, value, release_time FROM versions ANTI JOIN retracted USING (batch_id)
    WINDOW history AS (PARTITION BY vector_id, date_key ORDER BY batch_id)
    QUALIFY lag(batch_id) OVER history IS NULL
        OR (value, status_code, symbol_code) IS DISTINCT FROM lag((value, status_code, symbol_code)) OVER history
)
SELECT vector_id, date_key, count(batch_id) = 0 AS removed, old_value,
    last(value ORDER BY batch_id) AS value, last(release_time ORDER BY batch_id) AS release_time,
    min(batch_id) AS first_loaded_batch, max(batch_id) AS last_changed_batch,
    greatest(count(batch_id) - 1, 0) AS revisions
FROM touched LEFT JOIN remaining_changes USING (vector_id, date_key)
GROUP BY vector_id, date_key, old_value

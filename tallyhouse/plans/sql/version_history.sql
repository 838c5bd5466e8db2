SELECT vector_id, ref_period, count(*) AS versions, count(DISTINCT value) AS distinct_values,
    count(*) - count(value) AS suppressed_versions, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
    first(value ORDER BY batch_id) AS first_value, last(value ORDER BY batch_id) AS latest_value,
    min(value) AS min_value, max(value) AS max_value
FROM landed
GROUP BY vector_id, ref_period
HAVING distinct_values > 1

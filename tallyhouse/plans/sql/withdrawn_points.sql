SELECT vector_id, ref_period, last_read_batch, batch_id AS last_seen_batch, value
FROM facts JOIN (
    SELECT vector_id, batch_id AS last_read_batch, min(ref_period) AS oldest, max(ref_period) AS newest
    FROM versions GROUP BY vector_id, batch_id
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY vector_id)
) USING (vector_id)
WHERE ref_period BETWEEN oldest AND newest AND batch_id < last_read_batch

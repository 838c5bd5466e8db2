SELECT week_start, count(DISTINCT batch_id) FILTER (week = week_start) AS batches,
    count(DISTINCT vector_id) FILTER (week = week_start) AS series_read,
    count(DISTINCT (vector_id, ref_period)) FILTER (week = week_start) AS points_read,
    count(DISTINCT vector_id) AS series_read_4w, count(DISTINCT (vector_id, ref_period)) AS points_read_4w
FROM (
    SELECT *, week + unnest([0, 7, 14, 21]) AS week_start
    FROM (SELECT *, date_trunc('week', started_utc)::DATE AS week FROM landed JOIN ledger USING (batch_id))
)
GROUP BY week_start
HAVING batches > 0

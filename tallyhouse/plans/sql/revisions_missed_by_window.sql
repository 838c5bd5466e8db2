SELECT vector_id, count(*) AS revisions, count(*) FILTER (depth > 36) AS beyond_window,
    max(depth) AS window_needed, min(ref_period) AS oldest_month
FROM (SELECT *, rank() OVER (PARTITION BY vector_id, batch_id ORDER BY ref_period DESC) AS depth FROM versions)
WHERE is_revision
GROUP BY vector_id
HAVING window_needed > 36

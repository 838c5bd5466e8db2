SELECT vector_id, if(geography IS NULL, 'not_in_catalog', 'not_month_start') AS reason,
    count(DISTINCT ref_period) AS points, count(*) AS landed_rows,
    min(ref_period) AS first_period, max(ref_period) AS last_period, max(batch_id) AS last_batch
FROM landed LEFT JOIN series_catalog USING (vector_id)
WHERE geography IS NULL OR day(ref_period) <> 1
GROUP BY ALL

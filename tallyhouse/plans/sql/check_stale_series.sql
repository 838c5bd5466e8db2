SELECT vector_id, geography, indicator, industry, max(ref_period) FILTER (day(ref_period) = 1) AS latest_month,
    (DATE '2025-07-01' - latest_month)::INT AS age_days, max(batch_id) AS last_batch
FROM observations JOIN series_catalog USING (vector_id)
GROUP BY vector_id, geography, indicator, industry
HAVING age_days > 75

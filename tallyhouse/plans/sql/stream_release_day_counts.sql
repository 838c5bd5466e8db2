SELECT release_time::DATE AS release_day, indicator, count(*) AS landed_rows,
    count(*) - count(value) AS suppressed_rows, min(ref_period) AS oldest_period, max(ref_period) AS newest_period
FROM landed JOIN series_catalog USING (vector_id)
WHERE release_time IS NOT NULL
GROUP BY ALL

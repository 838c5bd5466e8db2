SELECT vector_id, (year(ref_period) * 100 + month(ref_period))::INT AS date_key, config_id,
    value, status_code, symbol_code, release_time, (FROM next_batch) AS first_loaded_batch
FROM last_landed
JOIN (SELECT vector_id, min(config_id) AS config_id FROM entries GROUP BY vector_id) USING (vector_id)
ANTI JOIN series_catalog USING (vector_id)
WHERE day(ref_period) = 1

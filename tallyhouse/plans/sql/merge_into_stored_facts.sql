WITH target AS (
    SELECT DISTINCT * FROM stored_facts
),
source AS (
    SELECT vector_id, date_key, geography_key, indicator_key, industry_key,
        value, status_code, symbol_code, release_time,
        next_batch_id AS first_loaded_batch, next_batch_id AS last_changed_batch
    FROM versions, dim_geography, dim_indicator, dim_industry, next_batch
    WHERE is_last AND geography = geography_name AND indicator = indicator_name AND industry = industry_name
),
updated AS (
    SELECT t.* REPLACE (s.value AS value, s.status_code AS status_code, s.symbol_code AS symbol_code,
        s.release_time AS release_time, s.last_changed_batch AS last_changed_batch)
    FROM target t JOIN source s ON s.vector_id = t.vector_id AND s.date_key = t.date_key
    WHERE (t.value, t.status_code, t.symbol_code) IS DISTINCT FROM (s.value, s.status_code, s.symbol_code)
)
SELECT *, 'inserted' AS action FROM source ANTI JOIN target USING (vector_id, date_key)
UNION ALL BY NAME SELECT *, 'updated' AS action FROM updated
UNION ALL BY NAME SELECT *, 'kept' AS action FROM target ANTI JOIN updated USING (vector_id, date_key)

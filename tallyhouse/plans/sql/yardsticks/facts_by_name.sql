-- The facts that a build gives, with names in place of the surrogate keys, whose values are open.
SELECT vector_id, date_key, geography AS geography_name, indicator AS indicator_name, industry AS industry_name,
    value, status_code, symbol_code, release_time,
    min(batch_id) OVER (PARTITION BY vector_id, date_key) AS first_loaded_batch, batch_id AS last_changed_batch
FROM changes
QUALIFY next_change IS NULL

SELECT vector_id, date_key, value, status_code, symbol_code, release_time, batch_id,
    geography_key, indicator_key, industry_key
FROM versions, dim_geography, dim_indicator, dim_industry
WHERE is_last AND geography = geography_name AND indicator = indicator_name AND industry = industry_name

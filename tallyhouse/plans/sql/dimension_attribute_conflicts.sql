SELECT * EXCLUDE (vector_id), count(*) AS series, min(vector_id) AS first_vector_id
FROM (
    SELECT vector_id, 'indicator' AS dimension, indicator AS member_name, unnest(['unit', 'is_rate']) AS attribute,
        unnest([c.unit, c.is_rate::TEXT]) AS catalog_value, unnest([d.unit, d.is_rate::TEXT]) AS stored_value
    FROM series_catalog c JOIN dim_indicator d ON indicator = indicator_name
    UNION ALL
    SELECT vector_id, 'industry', industry, unnest(['naics_code', 'sector']),
        unnest([c.naics_code, c.sector]), unnest([d.naics_code, d.sector])
    FROM series_catalog c JOIN dim_industry d ON industry = industry_name
)
WHERE catalog_value IS DISTINCT FROM stored_value
GROUP BY ALL

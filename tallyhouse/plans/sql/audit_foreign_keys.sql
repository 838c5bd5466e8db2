SELECT column_name, key_value, count(DISTINCT (vector_id, date_key)) AS fact_rows, count(DISTINCT vector_id) AS series
FROM (
    SELECT 'geography_key' AS column_name, geography_key AS key_value, *
    FROM stored_facts ANTI JOIN dim_geography USING (geography_key)
    UNION ALL SELECT 'indicator_key', indicator_key, * FROM stored_facts ANTI JOIN dim_indicator USING (indicator_key)
    UNION ALL SELECT 'industry_key', industry_key, * FROM stored_facts ANTI JOIN dim_industry USING (industry_key)
    UNION ALL SELECT 'date_key', date_key, * FROM stored_facts
    WHERE date_key // 100 NOT BETWEEN 1000 AND 9999 OR date_key % 100 NOT BETWEEN 1 AND 12
)
WHERE key_value IS NOT NULL
GROUP BY ALL

SELECT vector_id, config_id, table_id, geography, indicator, industry, naics_code, sector,
    if(is_rate, 'Percent', 'Persons (thousands)') AS unit, is_rate
FROM (
    SELECT *, count(*) OVER (PARTITION BY vector_id) AS listings,
        indicator IN ('Unemployment rate', 'Participation rate', 'Employment rate') AS is_rate
    FROM entries
)
QUALIFY bool_and(listings = 1 AND vector_id || table_id || geography || indicator || industry IS NOT NULL)
    OVER (PARTITION BY config_id)

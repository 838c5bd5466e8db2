SELECT rule, key_text, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM (
    SELECT 'observation_key' AS rule, batch_id || '|' || vector_id || '|' || ref_period AS key_text,
        o::TEXT AS whole_row
    FROM observations o
    UNION ALL
    SELECT 'fact_key', vector_id || '|' || date_key, f::TEXT FROM stored_facts f
    UNION ALL
    SELECT 'fact_grain', date_key || '|' || geography_key || '|' || indicator_key || '|' || industry_key, f::TEXT
    FROM stored_facts f
)
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING row_count > 1

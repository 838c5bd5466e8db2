SELECT vector_id, month_start,
    CASE WHEN value IS NULL THEN 'suppressed'
        WHEN month(month_start) = 6 AND year(month_start) % 4 = 0 THEN 'holdout' END AS kind,
    value AS actual
FROM facts
QUALIFY kind IS NOT NULL AND bool_or(kind IS NULL) OVER (PARTITION BY vector_id)

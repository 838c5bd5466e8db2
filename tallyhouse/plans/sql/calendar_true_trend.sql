SELECT vector_id, month_start, batch_id IS NULL AS is_missing, value,
    list_count(recent[1:12])::INT AS months_averaged, list_avg(recent[1:12]) AS avg_12m,
    value - recent[13] AS yoy_change
FROM (
    SELECT *, list_reverse(list(value) OVER (PARTITION BY vector_id ORDER BY month_start ROWS 12 PRECEDING)) AS recent
    FROM spanned_months LEFT JOIN facts USING (vector_id, geography, month_start)
)

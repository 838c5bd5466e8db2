SELECT s.vector_id, first_month, last_month, months, earlier.value AS value_before, later.value AS value_after,
    last_month = (SELECT max(month_start) FROM facts f WHERE f.vector_id = s.vector_id) AS is_open
FROM (
    SELECT vector_id, min(month_start) AS first_month, max(month_start) AS last_month, count(*)::INT AS months
    FROM (
        SELECT *, month_start - to_months((rank() OVER (PARTITION BY vector_id ORDER BY month_start))::INT) AS spell
        FROM facts WHERE value IS NULL
    )
    GROUP BY vector_id, spell
) s
LEFT JOIN facts earlier ON earlier.vector_id = s.vector_id AND earlier.month_start = first_month - INTERVAL 1 MONTH
LEFT JOIN facts later ON later.vector_id = s.vector_id AND later.month_start = last_month + INTERVAL 1 MONTH

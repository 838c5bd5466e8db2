SELECT vector_id, month_start, value AS actual, lag(value) OVER in_order AS previous
FROM facts
WHERE indicator = 'Unemployment rate' AND value BETWEEN 0 AND 100
WINDOW in_order AS (PARTITION BY vector_id ORDER BY month_start)
QUALIFY month_start >= '2023-06-01' AND count(*) OVER (in_order RANGE INTERVAL 12 MONTH PRECEDING) = 13

WITH ranked AS (
    SELECT month_start, geography, value AS rate,
        rank() OVER (PARTITION BY month_start ORDER BY value) AS position,
        count(*) OVER (PARTITION BY month_start) AS regions_ranked
    FROM totals WHERE indicator = 'Unemployment rate' AND geography <> 'Orravia' AND value IS NOT NULL
)
SELECT now.*, now.position - past.position AS position_change
FROM ranked now
LEFT JOIN ranked past ON past.geography = now.geography AND past.month_start + INTERVAL 1 YEAR = now.month_start

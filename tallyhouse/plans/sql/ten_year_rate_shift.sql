WITH ends AS (
    SELECT DISTINCT geography, indicator, max(month_start) OVER (PARTITION BY geography) AS window_end
    FROM total_rates WHERE geography <> 'Orravia'
),
means AS (
    SELECT geography, indicator, window_end,
        avg(value) FILTER (own AND age BETWEEN 0 AND 11) AS avg_now,
        avg(value) FILTER (own AND age BETWEEN 120 AND 131) AS avg_then,
        avg_now - avg_then AS change_pts,
        avg_now - avg(value) FILTER (NOT own AND age BETWEEN 0 AND 11) AS gap_now,
        avg_then - avg(value) FILTER (NOT own AND age BETWEEN 120 AND 131) AS gap_then
    FROM (
        SELECT e.*, value, source <> 'Orravia' AS own, datediff('month', month_start, window_end) AS age
        FROM (SELECT *, unnest([geography, 'Orravia']) AS source FROM ends) e
        JOIN total_rates r ON r.geography = source AND r.indicator = e.indicator
    )
    GROUP BY geography, indicator, window_end
)
SELECT geography, indicator, window_end,
    round(COLUMNS('_(now|then|pts)$') + sign(COLUMNS('_(now|then|pts)$')) * 1e-9, 1)
FROM means

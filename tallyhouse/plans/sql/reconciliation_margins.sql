SELECT geography, measure, count(*) AS months_compared, max(gap) AS worst_gap,
    first(month_start ORDER BY gap DESC, month_start) AS worst_month
FROM (
    SELECT geography, month_start, unnest(['rate_points', 'industry_pct']) AS measure,
        round(abs(unnest([rate - derived, 100 * excess])) + 1e-9, 2) AS gap
    FROM reconciled
)
WHERE gap IS NOT NULL
GROUP BY ALL

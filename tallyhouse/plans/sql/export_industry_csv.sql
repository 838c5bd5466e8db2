SELECT geography, window_end, industry, sector, round(COLUMNS('_(k|pct)$') + sign(COLUMNS('_(k|pct)$')) * 1e-9, 1)
FROM (
    SELECT geography, left(newest::TEXT, 7) AS window_end, industry, sector,
        means[0] AS employment_k,
        100 * means[0] / nullif(sum(means[0]) OVER (PARTITION BY geography), 0) AS share_pct,
        means[0] - means[1] AS change_1y_k,
        means[0] - means[10] AS change_10y_k,
        100 * (means[0] / nullif(means[10], 0) - 1) AS change_10y_pct
    FROM (
        SELECT geography, newest, industry, sector, map_from_entries(list((years_back, mean))) AS means
        FROM (
            SELECT geography, newest, industry, sector, years_back, avg(value) AS mean
            FROM industry_months GROUP BY ALL
        )
        GROUP BY ALL
    )
)

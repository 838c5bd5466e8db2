SELECT geography, industry, round(growth + sign(growth) * 1e-9, 1) AS change_10y_k,
    (rank() OVER (PARTITION BY geography ORDER BY change_10y_k DESC NULLS LAST, industry))::INT AS position
FROM (
    SELECT geography, industry, avg(value) FILTER (years_back = 0) - avg(value) FILTER (years_back = 10) AS growth
    FROM industry_months GROUP BY ALL
)

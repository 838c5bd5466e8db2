SELECT ['sector', 'geography', 'all'][1 + grouping(geography) + grouping(sector)] AS level, year, geography, sector,
    count(DISTINCT month_start) AS months_covered, count(DISTINCT vector_id) AS series,
    sum(value) / count(DISTINCT month_start) AS employment_k
FROM (SELECT *, year(month_start)::INT AS year FROM industry_months)
WHERE value IS NOT NULL AND geography <> 'Orravia'
GROUP BY year, ROLLUP (geography, sector)

-- The values that make up each geography's industry mix.
SELECT geography, industry, value
FROM facts
WHERE indicator = 'Employment' AND NOT is_total AND value > 0
QUALIFY month_start + INTERVAL 1 YEAR > max(month_start) OVER (PARTITION BY geography)

SELECT geography, indicator, left(month_start::TEXT, 7) AS month, value
FROM totals
WHERE indicator IN ('Unemployment rate', 'Participation rate')
QUALIFY month_start + INTERVAL 10 YEAR > max(month_start) OVER (PARTITION BY geography, indicator)

SELECT month_start, geography, industry, max(value) AS value,
    max(max(value) FILTER (is_total)) OVER (PARTITION BY month_start, geography) AS total
FROM facts
WHERE indicator = 'Employment' AND value > 0 AND geography <> 'Orravia'
GROUP BY month_start, geography, industry
QUALIFY industry <> 'Total, all industries' AND total IS NOT NULL

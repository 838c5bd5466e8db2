SELECT now.*, round(now.value - past.value + sign(now.value - past.value) * 1e-9, 1) AS delta,
    CASE WHEN delta <> 0 THEN if((delta < 0) = (now.indicator = 'Unemployment rate'), 'good', 'bad') END AS direction,
    if(now.indicator = 'Employment', NULL, whole.value) AS nation_value
FROM (FROM totals QUALIFY month_start = max(month_start) OVER (PARTITION BY geography, indicator)) now
LEFT JOIN totals past ON past.geography = now.geography AND past.indicator = now.indicator
    AND past.month_start + INTERVAL 1 YEAR = now.month_start
LEFT JOIN totals whole ON whole.geography = 'Orravia' AND whole.indicator = now.indicator
    AND whole.month_start = now.month_start
WHERE now.geography <> 'Orravia'
    AND now.indicator IN ('Unemployment rate', 'Participation rate', 'Employment rate', 'Employment')

SELECT * FROM (
    SELECT batch_id, geography, ref_period AS month_start,
        max(if(indicator = 'Unemployment rate', value, NULL)) AS rate,
        max(if(indicator = 'Unemployment', value, NULL)) AS unemployed,
        max(if(indicator = 'Labour force', value, NULL)) AS labour_force
    FROM versions WHERE industry = 'Total, all industries' GROUP BY ALL
)
WHERE rate + unemployed IS NOT NULL AND (labour_force = 0 OR abs(rate - 100 * unemployed / labour_force) > 0.1 + 1e-9)

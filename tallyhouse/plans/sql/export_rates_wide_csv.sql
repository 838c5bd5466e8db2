WITH wide AS (
    SELECT geography, left(month_start::TEXT, 7) AS month,
        max(if(indicator = 'Unemployment rate', value, NULL)) AS unemployment,
        max(if(indicator = 'Participation rate', value, NULL)) AS participation,
        max(if(indicator = 'Employment rate', value, NULL)) AS employment
    FROM total_rates GROUP BY ALL
)
SELECT geography, month,
    own.unemployment AS region_unemployment_rate, whole.unemployment AS nation_unemployment_rate,
    own.participation AS region_participation_rate, whole.participation AS nation_participation_rate,
    own.employment AS region_employment_rate, whole.employment AS nation_employment_rate
FROM wide own
FULL JOIN (
    SELECT regions.geography, wide.* EXCLUDE (geography)
    FROM wide, (SELECT DISTINCT geography FROM wide) regions WHERE wide.geography = 'Orravia'
) whole USING (geography, month)
WHERE geography <> 'Orravia'

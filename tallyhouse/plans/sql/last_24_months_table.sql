WITH wide AS (
    SELECT geography, month_start, bool_or(indicator = 'Unemployment rate') AS listed,
        max(if(indicator = 'Unemployment rate', value, NULL)) AS unemployment,
        max(if(indicator = 'Participation rate', value, NULL)) AS participation
    FROM totals GROUP BY ALL
)
SELECT own.geography, month_start,
    (rank() OVER (PARTITION BY own.geography ORDER BY month_start DESC))::INT AS position,
    own.unemployment AS region_unemployment, whole.unemployment AS nation_unemployment,
    own.participation AS region_participation, whole.participation AS nation_participation
FROM wide own LEFT JOIN (FROM wide WHERE geography = 'Orravia') whole USING (month_start)
WHERE own.listed AND own.geography <> 'Orravia'
QUALIFY position <= 24

SELECT *, region_value - nation_value AS gap_pts
FROM (SELECT * RENAME (value AS region_value) FROM total_rates)
FULL JOIN (
    SELECT regions.geography, indicator, month_start, value AS nation_value
    FROM total_rates nation, (SELECT DISTINCT geography FROM total_rates) regions
    WHERE nation.geography = 'Orravia'
) USING (geography, indicator, month_start)
WHERE geography <> 'Orravia'

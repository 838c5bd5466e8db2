SELECT * EXCLUDE (region_avg, nation_avg, gap_avg), round(COLUMNS('_avg') + sign(COLUMNS('_avg')) * 1e-9, 1)
FROM (
    SELECT own.geography, indicator, (year(month_start) // 10 * 10)::INT AS decade, count(*) AS paired_months,
        avg(own.value) AS region_avg, avg(whole.value) AS nation_avg, avg(own.value) - avg(whole.value) AS gap_avg
    FROM total_rates own JOIN total_rates whole USING (indicator, month_start)
    WHERE own.geography <> 'Orravia' AND whole.geography = 'Orravia' AND own.value + whole.value IS NOT NULL
    GROUP BY ALL
)

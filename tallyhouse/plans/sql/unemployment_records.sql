SELECT geography, min(rate) AS low_rate, first(month_start ORDER BY rate, month_start) AS low_month,
    max(rate) AS high_rate, first(month_start ORDER BY rate DESC, month_start) AS high_month,
    max(month_start) AS latest_month, latest_rate, max(month_start) FILTER (rate < latest_rate) AS last_lower_month
FROM (
    SELECT geography, month_start, max(value) AS rate,
        arg_max(max(value), month_start) OVER (PARTITION BY geography) AS latest_rate
    FROM facts WHERE is_total AND indicator = 'Unemployment rate' AND value BETWEEN 0 AND 100
    GROUP BY geography, month_start
)
GROUP BY geography, latest_rate

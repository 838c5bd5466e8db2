SELECT geography,
    count(*) FILTER (check_name = 'fact_grain_unique') AS grain_clashes,
    count(*) FILTER (check_name = 'monthly_gaps') AS missing_months,
    count(*) FILTER (check_name = 'rates_in_range') AS bad_rates,
    count(*) FILTER (check_name = 'series_fully_loaded') AS empty_series,
    count(*) FILTER (check_name = 'unemployment_rate_consistent') AS rate_mismatches,
    count(*) FILTER (check_name = 'industries_sum_to_total') AS sum_mismatches,
    count(check_name) = 0 AS publishable
FROM (SELECT DISTINCT geography FROM series_catalog) LEFT JOIN violations USING (geography)
GROUP BY geography

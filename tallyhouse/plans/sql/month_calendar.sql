SELECT (number // 12 * 100 + number % 12 + 1)::INT AS date_key,
    make_date(number // 12, number % 12 + 1, 1) AS month_start,
    (number // 12)::INT AS year, (number % 12 // 3 + 1)::INT AS quarter, (number % 12 + 1)::INT AS month,
    strftime(month_start, '%B') AS month_name, left(month_start::TEXT, 7) AS year_month
FROM (
    SELECT unnest(range(min(seen), max(seen) + 1)) AS number
    FROM (SELECT year(ref_period) * 12 + month(ref_period) - 1 AS seen FROM observations)
)

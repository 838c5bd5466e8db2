SELECT *, (DATE '2025-08-01' - latest_month)::INT AS age_days
FROM (SELECT max(month_start) AS latest_month FROM facts)
WHERE age_days > 75

SELECT vector_id, month_start, geography, indicator, value
FROM facts
WHERE is_rate AND value NOT BETWEEN 0 AND 100

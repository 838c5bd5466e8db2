-- The estimate that imputation has to beat: the value of the month before.
SELECT vector_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, value AS before
FROM facts
WHERE value IS NOT NULL

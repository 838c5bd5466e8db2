WITH vintages AS (
    SELECT * FROM versions JOIN ledger USING (batch_id),
        (VALUES ('old', TIMESTAMP '2024-10-01'), ('new', TIMESTAMP '2025-04-01')) moments(vintage, moment)
    WHERE status = 'succeeded' AND finished_utc <= moment
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY vintage, vector_id, ref_period)
)
SELECT vector_id, ref_period,
    CASE WHEN earlier.batch_id IS NULL THEN 'added'
        WHEN earlier.value IS NOT NULL AND later.value IS NULL THEN 'suppressed'
        WHEN earlier.value IS NULL AND later.value IS NOT NULL THEN 'released'
        WHEN earlier.value <> later.value THEN 'revised'
        WHEN (earlier.status_code, earlier.symbol_code) IS DISTINCT FROM (later.status_code, later.symbol_code)
            THEN 'recoded' END AS kind,
    earlier.value AS old_value, later.value AS new_value
FROM (FROM vintages WHERE vintage = 'new') later
LEFT JOIN (FROM vintages WHERE vintage = 'old') earlier USING (vector_id, ref_period)
WHERE kind IS NOT NULL

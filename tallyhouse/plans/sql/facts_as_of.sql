SELECT vector_id, ref_period, batch_id, value, status_code, symbol_code
FROM versions JOIN ledger USING (batch_id)
WHERE status = 'succeeded' AND finished_utc <= TIMESTAMP '2025-01-01'
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY vector_id, ref_period)

SELECT vector_id, ref_period, batch_id, is_revision AS revised
FROM versions JOIN ledger USING (batch_id)
WHERE NOT is_first AND started_utc >= '2025-01-01'

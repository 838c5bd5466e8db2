SELECT vector_id, ref_period, batch_id, value, status_code, symbol_code,
    min(batch_id) OVER (PARTITION BY vector_id, ref_period) AS first_loaded_batch
FROM versions
QUALIFY is_last

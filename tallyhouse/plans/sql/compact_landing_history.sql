SELECT * FROM landed
WINDOW history AS (PARTITION BY vector_id, ref_period ORDER BY batch_id)
QUALIFY (value, status_code, symbol_code) IS DISTINCT FROM lag((value, status_code, symbol_code)) OVER history

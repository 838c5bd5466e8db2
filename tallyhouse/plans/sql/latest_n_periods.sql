SELECT vector_id, ref_period, (rank() OVER (PARTITION BY vector_id ORDER BY ref_period DESC))::INT AS position,
    value, batch_id
FROM last_landed
QUALIFY position <= 36

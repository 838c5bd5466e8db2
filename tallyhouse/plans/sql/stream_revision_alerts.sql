SELECT vector_id, ref_period, batch_id, geography, indicator,
    CASE WHEN value IS NULL THEN 'suppressed' WHEN old_value IS NULL THEN 'released' ELSE 'moved' END AS kind,
    old_value, value AS new_value
FROM versions
WHERE is_rate AND NOT is_first AND ((value IS NULL) <> (old_value IS NULL) OR abs(value - old_value) >= 0.5 - 1e-9)

SELECT batch_id, vector_id, finished_utc::DATE::TEXT AS detected,
    geography, indicator, industry, left(ref_period::TEXT, 7) AS month,
    old_value, value AS new_value, value - old_value AS change
FROM versions LEFT JOIN ledger USING (batch_id)
WHERE is_revision

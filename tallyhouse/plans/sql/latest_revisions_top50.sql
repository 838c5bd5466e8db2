SELECT
    (row_number() OVER (ORDER BY finished_at DESC NULLS LAST, round(abs(value - old_value), 6) DESC NULLS LAST,
        vector_id, ref_period, batch_id))::INT AS position,
    batch_id, vector_id, finished_utc::DATE::TEXT AS detected,
    geography || ', ' || if(industry = 'Total, all industries', indicator, industry) AS series_name,
    left(ref_period::TEXT, 7) AS month,
    ifnull(old_value::TEXT::DECIMAL(38, 1)::TEXT, 'suppressed') AS old_text,
    ifnull(value::TEXT::DECIMAL(38, 1)::TEXT, 'suppressed') AS new_text
FROM versions LEFT JOIN ledger USING (batch_id)
WHERE is_revision
QUALIFY position <= 50

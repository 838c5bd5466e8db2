SELECT batch_id, count(l.vector_id) AS rows_landed,
    count(*) FILTER (is_first) AS facts_inserted,
    count(*) FILTER (is_revision) AS facts_revised,
    count(*) FILTER (NOT is_first AND NOT is_revision) AS unchanged,
    count(l.vector_id) - count(is_first) AS ignored,
    count(*) FILTER (is_first OR is_revision) > 0 AS changed
FROM (SELECT batch_id FROM landed UNION SELECT batch_id FROM load_batches WHERE status = 'succeeded')
LEFT JOIN landed l USING (batch_id)
LEFT JOIN versions USING (batch_id, vector_id, ref_period)
GROUP BY batch_id

WITH judged AS (
    SELECT fetch_id,
        CASE WHEN fetch_id IN (SELECT fetch_id FROM titles WHERE problem IS NOT NULL) THEN 'stopped'
            WHEN accepted THEN 'succeeded' ELSE 'failed' END AS status
    FROM fetches
),
offered AS (
    SELECT * FROM facts_then_delivered ANTI JOIN (FROM judged WHERE status = 'stopped') USING (fetch_id)
    WHERE depth <= 1000
),
loaded AS (
    SELECT *, lag(state) OVER (PARTITION BY vector_id, ref_period ORDER BY fetch_id NULLS FIRST) AS before
    FROM offered o
    WHERE depth <= 36 OR NOT EXISTS (
        FROM (SELECT DISTINCT fetch_id FROM offered WHERE is_fact) e WHERE e.fetch_id IS NULL OR e.fetch_id < o.fetch_id
    )
),
counted AS (
    SELECT fetch_id, count(depth) AS rows_landed, count(*) FILTER (is_fact AND before IS NULL) AS facts_inserted,
        count(*) FILTER (is_fact AND before IS NOT NULL AND state IS DISTINCT FROM before) AS facts_revised
    FROM judged LEFT JOIN loaded USING (fetch_id) WHERE status = 'succeeded' GROUP BY fetch_id
)
SELECT fetch_id, status,
    if(status = 'stopped', NULL,
        (SELECT coalesce(max(batch_id), 0) FROM (FROM load_batches UNION ALL BY NAME FROM observations))
            + count(*) FILTER (status <> 'stopped') OVER (ORDER BY fetch_id)) AS batch_id,
    rows_landed, facts_inserted, facts_revised, facts_inserted + facts_revised > 0 AS changed
FROM judged LEFT JOIN counted USING (fetch_id)

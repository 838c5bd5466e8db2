WITH batches AS (
    SELECT fetch_id, accepted, rank() OVER (ORDER BY fetch_id) AS batch_id,
        if(fetch_id > (SELECT min(fetch_id) FROM delivered WHERE is_fact AND depth <= 1000), 36, 1000) AS latest_n
    FROM fetches
),
loaded AS (
    SELECT *, lag(state) OVER (PARTITION BY vector_id, ref_period ORDER BY fetch_id) AS before
    FROM facts_then_delivered JOIN batches USING (fetch_id) WHERE depth <= latest_n
)
SELECT fetch_id, b.batch_id, if(b.latest_n = 36, 'incremental', 'full') AS mode, b.latest_n,
    if(b.accepted, 'succeeded', 'failed') AS status,
    if(b.accepted, count(depth), NULL) AS rows_landed,
    if(b.accepted, count(*) FILTER (is_fact AND before IS NULL), NULL) AS facts_inserted,
    if(b.accepted, count(*) FILTER (is_fact AND before IS NOT NULL AND state IS DISTINCT FROM before), NULL)
        AS facts_revised
FROM batches b LEFT JOIN loaded USING (fetch_id)
GROUP BY fetch_id, b.batch_id, b.latest_n, b.accepted

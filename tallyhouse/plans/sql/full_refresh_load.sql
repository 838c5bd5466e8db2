SELECT fetch_id, vector_id, count(*) AS rows_landed,
    count(*) FILTER (is_fact AND before IS NULL) AS facts_inserted,
    count(*) FILTER (is_fact AND revised) AS facts_revised,
    count(*) FILTER (is_fact AND revised AND depth > 36) AS revised_beyond_window
FROM (
    SELECT *, lag(state) OVER (PARTITION BY vector_id, ref_period ORDER BY fetch_id NULLS FIRST) AS before,
        before IS NOT NULL AND state IS DISTINCT FROM before AS revised
    FROM facts_then_delivered WHERE depth <= 1000
)
WHERE fetch_id IS NOT NULL
GROUP BY ALL

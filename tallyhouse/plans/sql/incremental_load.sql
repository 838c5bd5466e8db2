SELECT vector_id, ref_period, if(bool_or(fetch_id IS NULL), 'revised', 'inserted') AS action,
    max(value) FILTER (fetch_id IS NULL) AS old_value,
    last(COLUMNS(['value', 'status_code', 'symbol_code', 'release_time']) ORDER BY fetch_id NULLS FIRST),
    max(fetch_id) AS last_changed_fetch, count(*) - 1 AS revisions
FROM (
    SELECT * FROM facts_then_delivered
    WHERE is_fact AND depth <= 36
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY vector_id, ref_period ORDER BY fetch_id NULLS FIRST)
)
GROUP BY vector_id, ref_period
HAVING count(fetch_id) > 0

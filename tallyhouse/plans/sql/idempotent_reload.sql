WITH loaded AS (
    SELECT *, lag(state) OVER (PARTITION BY vector_id, ref_period ORDER BY fetch_id NULLS FIRST) AS before
    FROM facts_then_delivered WHERE depth <= 36
    QUALIFY fetch_id IS NOT NULL
),
growth(place, stage, landed_rows, fact_rows, revision_rows) AS (
    SELECT 1, 'before', (SELECT count(*) FROM landed), count(*) FILTER (is_first), count(*) FILTER (is_revision)
    FROM versions
    UNION ALL
    SELECT 2, 'loaded', count(*), count(*) FILTER (is_fact AND before IS NULL),
        count(*) FILTER (is_fact AND before IS NOT NULL AND state IS DISTINCT FROM before)
    FROM loaded
    UNION ALL
    SELECT 3, 'reloaded', count(*), 0, 0
    FROM loaded WHERE fetch_id = (SELECT max(fetch_id) FROM fetches WHERE accepted)
)
SELECT stage, (sum(COLUMNS('_rows')) OVER (ORDER BY place))::BIGINT FROM growth

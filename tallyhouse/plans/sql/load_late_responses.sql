WITH arrivals AS (
    SELECT response_id, fetch_id,
        if(epoch_us(received_at) > min(epoch_us(received_at)) OVER (PARTITION BY fetch_id) + 43200000000, 2, 1) AS run
    FROM bodies
),
-- Each fault with the run from which on it is known.
faults AS (
    SELECT fetch_id, run FROM arrivals
    WHERE response_id IN (
        FROM unreadable
        UNION SELECT response_id FROM any_elements WHERE NOT succeeded
        UNION SELECT response_id FROM points WHERE NOT complete)
    UNION ALL
    SELECT fetch_id, list(run ORDER BY run)[2] FROM points JOIN arrivals USING (response_id, fetch_id)
    GROUP BY fetch_id, vector_id, ref_period HAVING count(*) > 1
),
attempts AS (
    SELECT *, NOT EXISTS (FROM faults f WHERE f.fetch_id = a.fetch_id AND f.run <= a.run) AS sound
    FROM (SELECT run, fetch_id, count(*) AS responses FROM arrivals GROUP BY ALL) a
),
offered AS (
    SELECT run, fetch_id, vector_id, ref_period, value, status_code, symbol_code
    FROM points JOIN arrivals USING (response_id, fetch_id) JOIN attempts USING (run, fetch_id)
    WHERE sound
    QUALIFY rank() OVER (PARTITION BY run, fetch_id, vector_id ORDER BY ref_period DESC) <= 36
),
marked AS (
    SELECT *, max(fetch_id) OVER (PARTITION BY vector_id, ref_period ORDER BY run, fetch_id) > fetch_id AS superseded,
        day(ref_period) = 1 AND vector_id IN (SELECT vector_id FROM series_catalog) AS is_fact
    FROM offered
    UNION ALL BY NAME
    SELECT 0 AS run, vector_id, ref_period, value, status_code, symbol_code, false AS superseded FROM facts
),
compared AS (
    SELECT *, (value, status_code, symbol_code) AS state,
        lag((value, status_code, symbol_code))
            OVER (PARTITION BY vector_id, ref_period, superseded ORDER BY run, fetch_id) AS before
    FROM marked
),
counted AS (
    SELECT run, fetch_id,
        count(*) FILTER (NOT superseded) AS rows_landed,
        count(*) FILTER (superseded) AS rows_superseded,
        count(*) FILTER (is_fact AND NOT superseded AND before IS NULL) AS facts_inserted,
        count(*) FILTER (is_fact AND NOT superseded AND before IS NOT NULL AND state IS DISTINCT FROM before)
            AS facts_revised
    FROM attempts LEFT JOIN compared USING (run, fetch_id) WHERE sound GROUP BY ALL
)
SELECT run, fetch_id, responses, if(sound, 'succeeded', 'failed') AS status,
    rows_landed, rows_superseded, facts_inserted, facts_revised
FROM attempts LEFT JOIN counted USING (run, fetch_id)

WITH loaded AS (
    SELECT fetch_id, vector_id, ref_period, value, (value, status_code, symbol_code) AS state
    FROM delivered SEMI JOIN next_catalog USING (vector_id) WHERE depth <= 36 AND day(ref_period) = 1
),
steps AS (
    SELECT true AS starting, vector_id, ref_period, value, (value, status_code, symbol_code) AS state FROM facts
    UNION ALL BY NAME
    SELECT vector_id, ref_period, value, (value, status_code, symbol_code) AS state
    FROM last_landed SEMI JOIN next_catalog USING (vector_id) ANTI JOIN series_catalog USING (vector_id)
    WHERE day(ref_period) = 1 AND EXISTS (FROM fetches WHERE accepted)
    UNION ALL BY NAME FROM loaded
),
ended AS (
    SELECT vector_id, year(ref_period)::INT * 100 + month(ref_period)::INT AS date_key,
        last(value ORDER BY fetch_id NULLS FIRST) AS value, count(starting) > 0 AS started,
        CASE WHEN NOT started THEN 'inserted' WHEN count(DISTINCT state) > 1 THEN 'revised' ELSE 'kept' END AS action
    FROM steps GROUP BY vector_id, ref_period
)
SELECT vector_id, date_key, geography, indicator, industry, value, action
FROM ended
JOIN (SELECT *, true AS started FROM series_catalog UNION ALL SELECT *, false FROM next_catalog)
    USING (vector_id, started)

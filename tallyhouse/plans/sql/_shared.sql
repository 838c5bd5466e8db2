-- Relations that the definitions in this folder build on.
WITH landed AS (
    SELECT DISTINCT * FROM observations
),
last_landed AS (
    SELECT * FROM landed QUALIFY batch_id = max(batch_id) OVER (PARTITION BY vector_id, ref_period)
),
versions AS (
    SELECT *,
        year(ref_period)::INT * 100 + month(ref_period)::INT AS date_key,
        lag(value) OVER history AS old_value,
        lag(batch_id) OVER history IS NULL AS is_first,
        lead(batch_id) OVER history IS NULL AS is_last,
        lag(batch_id) OVER history IS NOT NULL AND (value, status_code, symbol_code)
            IS DISTINCT FROM lag((value, status_code, symbol_code)) OVER history AS is_revision
    FROM landed JOIN series_catalog USING (vector_id)
    WHERE day(ref_period) = 1
    WINDOW history AS (PARTITION BY vector_id, ref_period ORDER BY batch_id)
),
changes AS (
    SELECT *,
        lag(release_time) OVER history AS old_release_time,
        lead(batch_id) OVER history AS next_change
    FROM versions
    WHERE is_first OR is_revision
    WINDOW history AS (PARTITION BY vector_id, ref_period ORDER BY batch_id)
),
facts AS (
    SELECT *, ref_period AS month_start, industry = 'Total, all industries' AS is_total
    FROM last_landed JOIN series_catalog USING (vector_id)
    WHERE day(ref_period) = 1
),
totals AS (
    SELECT geography, indicator, month_start, max(value) AS value FROM facts WHERE is_total GROUP BY ALL
),
total_rates AS (
    SELECT geography, indicator, month_start, max(value) AS value
    FROM facts WHERE is_total AND is_rate GROUP BY ALL
),
industry_months AS (
    SELECT *,
        max(month_start) OVER (PARTITION BY geography) AS newest,
        datediff('month', month_start, max(month_start) OVER (PARTITION BY geography)) // 12 AS years_back
    FROM facts WHERE indicator = 'Employment' AND NOT is_total
),
operands AS (
    SELECT geography, month_start,
        max(if(is_total AND indicator = 'Unemployment rate', value, NULL)) AS rate,
        max(if(is_total AND indicator = 'Unemployment', value, NULL)) AS unemployed,
        max(if(is_total AND indicator = 'Labour force', value, NULL)) AS labour_force,
        max(if(is_total AND indicator = 'Employment', value, NULL)) AS total,
        sum(if(NOT is_total AND indicator = 'Employment', value, NULL)) AS industry_sum
    FROM facts GROUP BY ALL
),
reconciled AS (
    SELECT *,
        100 * unemployed / nullif(labour_force, 0) AS derived,
        industry_sum / nullif(total, 0) - 1 AS excess,
        rate + unemployed IS NOT NULL AND (labour_force = 0 OR abs(rate - derived) > 0.1 + 1e-9) AS rate_is_off,
        industry_sum IS NOT NULL AND (total = 0 OR abs(excess) > 0.005 + 1e-9) AS sum_is_off
    FROM operands
),
spanned_months AS (
    SELECT vector_id, geography,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM facts GROUP BY vector_id, geography
),
violations AS (
    SELECT 'fact_grain_unique' AS check_name, geography
    FROM facts GROUP BY geography, indicator, industry, month_start HAVING count(*) > 1
    UNION ALL SELECT 'monthly_gaps', geography FROM spanned_months ANTI JOIN facts USING (vector_id, month_start)
    UNION ALL SELECT 'rates_in_range', geography FROM facts WHERE is_rate AND value NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'series_fully_loaded', geography FROM series_catalog ANTI JOIN facts USING (vector_id)
    UNION ALL SELECT 'unemployment_rate_consistent', geography FROM reconciled WHERE rate_is_off
    UNION ALL SELECT 'industries_sum_to_total', geography FROM reconciled WHERE sum_is_off
),
ledger AS (
    SELECT *, timezone('UTC', started_at) AS started_utc, timezone('UTC', finished_at) AS finished_utc
    FROM load_batches
),
next_batch AS (
    SELECT coalesce(max(batch_id), 0) + 1 AS next_batch_id FROM load_batches
),
entries AS (
    SELECT config_id, entry.vector_id, labour_force.table_id, entry.geography, entry.indicator,
        'Total, all industries' AS industry, NULL AS naics_code, NULL AS sector
    FROM (SELECT *, unnest(labour_force.series) AS entry FROM catalog_configs)
    UNION ALL
    SELECT config_id, entry.vector_id, section.table_id, section.geography, section.indicator,
        entry.industry, entry.naics, entry.sector
    FROM (
        SELECT config_id, employment_by_industry AS section, unnest(employment_by_industry.series) AS entry
        FROM catalog_configs
    )
),
titles AS (
    SELECT fetch_id, vector_id, series_title AS got_title,
        geography || ';' || if(industry = 'Total, all industries',
            indicator || ';Total - Gender;15 years and over', industry) || ';Estimate;Seasonally adjusted'
            AS expected_title,
        CASE WHEN info_id IS NULL THEN 'missing'
            WHEN status IS DISTINCT FROM 'SUCCESS' THEN 'failed'
            WHEN series_title IS DISTINCT FROM expected_title THEN 'mismatch' END AS problem
    FROM (SELECT * FROM series_catalog, (SELECT fetch_id FROM series_info UNION SELECT fetch_id FROM api_responses))
    LEFT JOIN (
        SELECT DISTINCT * FROM series_info QUALIFY info_id = max(info_id) OVER (PARTITION BY fetch_id, vector_id)
    ) USING (fetch_id, vector_id)
),
bodies AS (
    SELECT DISTINCT response_id, fetch_id, received_at, if(json_valid(body), body, 'null')::JSON AS document
    FROM api_responses
),
any_elements AS (
    SELECT *, (element ->> 'status') IS NOT DISTINCT FROM 'SUCCESS' AS succeeded, element -> 'object' AS answer
    FROM (SELECT response_id, fetch_id, unnest(document -> '$[*]') AS element FROM bodies)
),
any_points AS (
    SELECT response_id, fetch_id, point, vector_id,
        try_strptime(point ->> 'refPer', '%Y-%m-%d')::DATE AS ref_period,
        try_cast(point ->> 'value' AS DOUBLE) AS value,
        try_cast(point ->> 'decimals' AS INT) AS decimals,
        try_cast(point ->> 'scalarFactorCode' AS INT) AS scalar_factor_code,
        try_cast(point ->> 'symbolCode' AS INT) AS symbol_code,
        try_cast(point ->> 'statusCode' AS INT) AS status_code,
        try_strptime(point ->> 'releaseTime', '%Y-%m-%dT%H:%M') AS release_time
    FROM (
        SELECT response_id, fetch_id, try_cast(answer ->> 'vectorId' AS BIGINT) AS vector_id,
            unnest(answer -> '$.vectorDataPoint[*]') AS point
        FROM any_elements WHERE succeeded
    )
),
unreadable AS (
    SELECT response_id FROM bodies WHERE json_type(document) <> 'ARRAY'
    UNION
    SELECT response_id FROM any_elements
    WHERE json_type(element) IS DISTINCT FROM 'OBJECT' OR succeeded AND (
        json_type(answer) IS DISTINCT FROM 'OBJECT'
        OR json_type(answer, 'vectorDataPoint') NOT IN ('ARRAY', 'NULL')
        OR json_type(answer, 'coordinate') NOT IN ('VARCHAR', 'NULL')
        OR NOT list_has_all(['BIGINT', 'UBIGINT', 'NULL'],
            json_type(answer, ['vectorId', 'productId', 'responseStatusCode'])))
    UNION
    SELECT response_id FROM any_points
    WHERE json_type(point) NOT IN ('OBJECT', 'NULL')
        OR (point ->> 'refPer') IS NOT NULL AND ref_period IS NULL
        OR (point ->> 'releaseTime') IS NOT NULL AND release_time IS NULL
        OR json_type(point, 'value') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
        OR NOT list_has_all(['BIGINT', 'UBIGINT', 'NULL'],
            json_type(point, ['decimals', 'scalarFactorCode', 'symbolCode', 'statusCode']))
),
points AS (
    SELECT * EXCLUDE (point), vector_id IS NOT NULL AND ref_period IS NOT NULL AS complete
    FROM any_points ANTI JOIN unreadable USING (response_id)
),
fetches AS (
    SELECT *, unreadable_bodies + failed_elements + incomplete_points + repeated_pairs = 0 AS accepted
    FROM (
        SELECT fetch_id, count(*) AS responses, max(received_at) AS last_received_at,
            count(*) FILTER (response_id IN (FROM unreadable)) AS unreadable_bodies,
            (SELECT count(*) FROM any_elements e ANTI JOIN unreadable USING (response_id)
                WHERE e.fetch_id = b.fetch_id AND NOT succeeded) AS failed_elements,
            (SELECT count(*) FROM points p WHERE p.fetch_id = b.fetch_id) AS points,
            (SELECT count(*) FROM points p WHERE p.fetch_id = b.fetch_id AND NOT complete) AS incomplete_points,
            (SELECT count(*) FROM (
                SELECT fetch_id FROM points WHERE complete GROUP BY fetch_id, vector_id, ref_period HAVING count(*) > 1
            ) p WHERE p.fetch_id = b.fetch_id) AS repeated_pairs
        FROM bodies b GROUP BY fetch_id
    )
),
delivered AS (
    SELECT fetch_id, vector_id, ref_period, value, status_code, symbol_code, release_time,
        rank() OVER (PARTITION BY fetch_id, vector_id ORDER BY ref_period DESC) AS depth,
        day(ref_period) = 1 AND vector_id IN (SELECT vector_id FROM series_catalog) AS is_fact
    FROM points WHERE fetch_id IN (SELECT fetch_id FROM fetches WHERE accepted)
),
-- The current facts, which have no fetch_id, and after them the points of the good fetches.
facts_then_delivered AS (
    SELECT *, (value, status_code, symbol_code) AS state
    FROM (
        SELECT vector_id, ref_period, value, status_code, symbol_code, 0 AS depth, true AS is_fact FROM facts
        UNION ALL BY NAME SELECT * FROM delivered
    )
)

WITH applied AS (
    SELECT fetch_id FROM fetches WHERE accepted
),
states AS (
    SELECT a.fetch_id, vector_id, ref_period, value, geography, indicator, industry, is_rate,
        industry = 'Total, all industries' AS is_total
    FROM applied a
    JOIN facts_then_delivered d ON d.fetch_id IS NULL OR d.fetch_id <= a.fetch_id
    JOIN series_catalog USING (vector_id)
    WHERE is_fact AND depth <= 36
    QUALIFY row_number() OVER (PARTITION BY a.fetch_id, vector_id, ref_period ORDER BY d.fetch_id DESC NULLS LAST) = 1
),
state_months AS (
    SELECT fetch_id,
        max(value) FILTER (is_total AND indicator = 'Unemployment rate') AS rate,
        max(value) FILTER (is_total AND indicator = 'Unemployment') AS unemployed,
        max(value) FILTER (is_total AND indicator = 'Labour force') AS labour_force,
        max(value) FILTER (is_total AND indicator = 'Employment') AS total,
        sum(value) FILTER (NOT is_total AND indicator = 'Employment') AS industry_sum
    FROM states GROUP BY fetch_id, geography, ref_period
),
state_series AS (
    SELECT fetch_id, datediff('month', min(ref_period), max(ref_period)) + 1 - count(*) AS skipped
    FROM states GROUP BY fetch_id, vector_id
),
clashes AS (
    SELECT fetch_id FROM states GROUP BY fetch_id, geography, indicator, industry, ref_period HAVING count(*) > 1
)
SELECT *, grain_clashes + missing_months + bad_rates + empty_series + rate_mismatches + sum_mismatches = 0 AS passed
FROM (
    SELECT fetch_id,
        (SELECT count(*) FROM clashes WHERE fetch_id = a.fetch_id) AS grain_clashes,
        (SELECT coalesce(sum(skipped), 0)::BIGINT FROM state_series WHERE fetch_id = a.fetch_id) AS missing_months,
        (SELECT count(*) FROM states WHERE fetch_id = a.fetch_id AND is_rate AND value NOT BETWEEN 0 AND 100)
            AS bad_rates,
        (SELECT count(*) FROM series_catalog) - (SELECT count(*) FROM state_series WHERE fetch_id = a.fetch_id)
            AS empty_series,
        (SELECT count(*) FROM state_months WHERE fetch_id = a.fetch_id AND rate + unemployed IS NOT NULL
            AND (labour_force = 0 OR abs(rate - 100 * unemployed / labour_force) > 0.1 + 1e-9)) AS rate_mismatches,
        (SELECT count(*) FROM state_months WHERE fetch_id = a.fetch_id AND industry_sum IS NOT NULL
            AND (total = 0 OR abs(industry_sum / total - 1) > 0.005 + 1e-9)) AS sum_mismatches
    FROM applied a
)

SELECT *,
    round(100 * (region_sum / nullif(total, 0) - 1) + sign(region_sum / nullif(total, 0) - 1) * 1e-9, 2) AS diff_pct
FROM (
    SELECT nation, indicator, industry, ref_period AS month_start,
        count(DISTINCT geography) FILTER (geography <> nation) AS regions,
        sum(value) FILTER (geography <> nation) AS region_sum,
        max(value) FILTER (geography = nation) AS total
    FROM (
        SELECT DISTINCT * FROM partner_observations
        QUALIFY batch_id = max(batch_id) OVER (PARTITION BY vector_id, ref_period)
    )
    JOIN partner_catalog USING (vector_id)
    WHERE day(ref_period) = 1 AND NOT is_rate AND value IS NOT NULL
    GROUP BY ALL
)
WHERE region_sum IS NOT NULL AND (total = 0 OR abs(region_sum / total - 1) > 0.005 + 1e-9)

SELECT ref_period, len(lags) AS points, lags[1] AS min_days, lags[(len(lags) + 1) // 2] AS median_days,
    lags[-1] AS max_days, len([days FOR days IN lags IF days <= 7]) AS within_week
FROM (
    SELECT ref_period, list_sort(list((finished_utc::DATE - release_time::DATE)::INT)) AS lags
    FROM versions JOIN ledger USING (batch_id)
    WHERE is_first AND mode = 'incremental' AND finished_at IS NOT NULL AND release_time IS NOT NULL
    GROUP BY ref_period
)

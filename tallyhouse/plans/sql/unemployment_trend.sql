SELECT vector_id, month_start, geography, value AS unemployment_rate,
    list_avg(recent[1:12]) AS rate_12m_avg, value - recent[13] AS yoy_change_pts
FROM (
    SELECT *, list_reverse(list(value) OVER (PARTITION BY vector_id ORDER BY month_start ROWS 12 PRECEDING)) AS recent
    FROM facts WHERE indicator = 'Unemployment rate'
)

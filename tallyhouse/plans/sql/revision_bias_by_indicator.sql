SELECT indicator, year(ref_period)::INT AS year, count(*) AS points,
    count(*) FILTER (drift > 0) AS revised_up, count(*) FILTER (drift < 0) AS revised_down,
    avg(abs(drift)) AS mean_abs_revision, max(abs(drift)) AS max_abs_revision
FROM (
    SELECT indicator, ref_period, last(value ORDER BY batch_id) - first(value ORDER BY batch_id) AS drift
    FROM versions GROUP BY vector_id, indicator, ref_period HAVING count(*) > 1
)
WHERE drift IS NOT NULL
GROUP BY ALL

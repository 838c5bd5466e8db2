SELECT date_trunc('week', started_utc)::DATE AS week_start, mode, count(*) AS runs,
    count(*) FILTER (status = 'succeeded') AS succeeded,
    count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (status NOT IN ('succeeded', 'failed')) AS unfinished,
    avg(epoch(finished_utc - started_utc)) FILTER (status = 'succeeded') AS mean_seconds,
    max(epoch(finished_utc - started_utc)) FILTER (status = 'succeeded') AS max_seconds,
    ifnull(sum(size) FILTER (status = 'succeeded'), 0)::BIGINT AS rows_landed,
    count(*) FILTER (status = 'succeeded' AND size IS NULL) AS empty_runs
FROM ledger LEFT JOIN (SELECT batch_id, count(*) AS size FROM landed GROUP BY batch_id) USING (batch_id)
GROUP BY ALL

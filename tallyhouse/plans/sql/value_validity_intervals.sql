SELECT c.vector_id, c.ref_period, c.batch_id AS from_batch, c.next_change AS to_batch, c.value,
    count(*) AS versions, opened.finished_at AS valid_from, closed.finished_at AS valid_to,
    c.next_change IS NULL AS is_current
FROM versions v
ASOF JOIN changes c ON v.vector_id = c.vector_id AND v.ref_period = c.ref_period AND v.batch_id >= c.batch_id
LEFT JOIN ledger opened ON opened.batch_id = c.batch_id
LEFT JOIN ledger closed ON closed.batch_id = c.next_change
GROUP BY ALL

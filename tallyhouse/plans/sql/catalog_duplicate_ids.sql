SELECT vector_id, count(*) AS entries, count(DISTINCT config_id) AS files, min(config_id) AS first_config_id
FROM entries
GROUP BY vector_id
HAVING count(vector_id) > 1

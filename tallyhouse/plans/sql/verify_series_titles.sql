SELECT fetch_id, vector_id, problem, expected_title, got_title
FROM titles SEMI JOIN series_info USING (fetch_id)
WHERE problem IS NOT NULL

SELECT fetch_id, count(vector_id) AS series_checked, count(problem) AS problems
FROM (SELECT DISTINCT fetch_id FROM series_info) LEFT JOIN titles USING (fetch_id)
GROUP BY fetch_id

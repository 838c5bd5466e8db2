SELECT month_start, geography, indicator, industry, count(*) AS n, list_sort(list(vector_id)) AS vector_ids
FROM facts
GROUP BY ALL
HAVING n > 1

SELECT config_id, array_to_string(list_sort(list_distinct(flatten(list(faults)))), '; ') AS reasons,
    count(*) AS faulty_entries
FROM (
    SELECT config_id, list_distinct([
        if(vector_id IS NULL, 'missing vector_id', NULL),
        if(table_id IS NULL, 'missing table_id', NULL),
        if(geography IS NULL, 'missing geography', NULL),
        if(indicator IS NULL, 'missing indicator', NULL),
        if(industry IS NULL, 'missing industry', NULL),
        if(count(vector_id) OVER (PARTITION BY vector_id) > 1, 'repeated vector_id', NULL)
    ]) AS faults
    FROM entries
)
WHERE len(faults) > 0
GROUP BY config_id

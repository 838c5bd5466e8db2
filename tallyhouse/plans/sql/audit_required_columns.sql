SELECT table_name, column_name, total_rows, total_rows - filled AS null_rows, total_rows = filled AS passed
FROM (
    SELECT 'observations' AS table_name, count(*) AS total_rows,
        count(COLUMNS(['batch_id', 'vector_id', 'ref_period']))
    FROM observations
    UNION ALL BY NAME
    SELECT 'load_batches' AS table_name, count(*) AS total_rows, count(COLUMNS(* EXCLUDE (finished_at)))
    FROM load_batches
    UNION ALL BY NAME
    SELECT 'series_catalog' AS table_name, count(*) AS total_rows, count(COLUMNS(* EXCLUDE (naics_code, sector)))
    FROM series_catalog
    UNION ALL BY NAME
    SELECT 'stored_facts' AS table_name, count(*) AS total_rows, count(COLUMNS('_(id|key|batch)$'))
    FROM stored_facts
) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, total_rows))))

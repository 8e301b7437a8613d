WITH counts AS (
    SELECT 'staged_users' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (row_no, batch_id)))
    FROM staged_users
    UNION ALL BY NAME
    SELECT 'staged_lists' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (row_no, batch_id)))
    FROM staged_lists
    UNION ALL BY NAME
    SELECT 'staged_todos' AS table_name, count(*) AS row_count,
           count(COLUMNS(* EXCLUDE (row_no, batch_id, finished_at)))
    FROM staged_todos
)
SELECT table_name, column_name, row_count - filled AS null_count, row_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled)

WITH claims AS (
    SELECT 'user_name' AS column_name, user_name AS value, false AS staged FROM app_users
    UNION ALL SELECT 'email', email, false FROM app_users
    UNION ALL SELECT 'user_name', user_name, true FROM staged_users
    UNION ALL SELECT 'email', email, true FROM staged_users
)
SELECT column_name, value, count(*) FILTER (NOT staged) AS stored_rows, count(*) FILTER (staged) AS staged_rows
FROM claims GROUP BY column_name, value HAVING count(value) > 1

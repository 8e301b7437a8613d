WITH written AS (
    SELECT t.creator_id AS user_id, u.registration_dt, t.created_at::DATE AS date, t.list_id
    FROM app_todos t LEFT JOIN app_users u ON u.id = t.creator_id
)
SELECT 'agg_daily_user_todo' AS mart, user_id, registration_dt, date,
       count(*) AS todos, count(DISTINCT list_id) AS lists, count(*) AS finished
FROM written GROUP BY user_id, registration_dt, date
UNION ALL
SELECT 'dim_user', user_id, registration_dt, max(date), count(*), count(DISTINCT (date, list_id)), count(*)
FROM written GROUP BY user_id, registration_dt

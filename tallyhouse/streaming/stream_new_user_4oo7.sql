WITH sign_ups AS (
    SELECT id AS user_id, arg_min(registration_dt, change_id)::DATE AS registration_date
    FROM user_changes WHERE op = 'insert' GROUP BY id
)
SELECT user_id, registration_date,
       count(DISTINCT created_at::DATE) FILTER (created_at::DATE - registration_date BETWEEN 0 AND 6) AS active_days,
       active_days >= 4 AS activated
FROM sign_ups LEFT JOIN todo_changes ON creator_id = user_id AND op = 'insert'
GROUP BY user_id, registration_date

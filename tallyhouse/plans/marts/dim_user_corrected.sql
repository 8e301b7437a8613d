SELECT u.id AS user_id, u.registration_dt, u.last_login_dt::DATE AS last_login_date, count(t.id) AS total_todo,
       count(DISTINCT t.list_id) AS total_list, count(*) FILTER (t.is_finished) AS total_finished_todo
FROM app_users u LEFT JOIN app_todos t ON t.creator_id = u.id
GROUP BY ALL

SELECT u.id AS user_id, u.registration_dt::DATE AS registration_date,
       count(DISTINCT t.created_at::DATE) FILTER (t.created_at::DATE - u.registration_dt::DATE BETWEEN 0 AND 6)
           AS active_days,
       active_days >= 4 AS activated
FROM app_users u LEFT JOIN app_todos t ON t.creator_id = u.id
WHERE DATE '2024-03-01' - u.registration_dt::DATE BETWEEN 7 AND 37
GROUP BY u.id, u.registration_dt

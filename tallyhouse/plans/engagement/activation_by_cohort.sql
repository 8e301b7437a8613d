WITH days AS (
    SELECT DISTINCT creator_id AS user_id, created_at::DATE AS date FROM app_todos WHERE created_at < DATE '2024-03-01'
), members AS (
    SELECT date_trunc('week', u.registration_dt)::DATE AS cohort_week,
           count(*) FILTER (d.date - u.registration_dt::DATE BETWEEN 0 AND 6) >= 4 AS activated,
           max(d.date) AS last_date
    FROM app_users u LEFT JOIN days d ON d.user_id = u.id
    WHERE u.registration_dt::DATE <= DATE '2024-03-01' - 7
    GROUP BY u.id, u.registration_dt
)
SELECT cohort_week, activated, count(*) AS users, count(*) / sum(count(*)) OVER (PARTITION BY cohort_week) AS share,
       count(*) FILTER (last_date < DATE '2024-03-01' - 30) AS churned
FROM members GROUP BY cohort_week, activated

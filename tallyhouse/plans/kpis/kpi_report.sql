WITH users AS (
    SELECT id, DATE '2024-03-01' - registration_dt::DATE AS age FROM app_users WHERE age >= 1
), todos AS (
    SELECT creator_id, is_finished, DATE '2024-03-01' - created_at::DATE AS age FROM app_todos WHERE age >= 1
), days AS (
    SELECT creator_id, age, lead(age) OVER (PARTITION BY creator_id ORDER BY age) - age AS gap
    FROM (SELECT DISTINCT creator_id, age FROM todos)
), cohort AS (
    SELECT count(*) FILTER (u.age - d.age BETWEEN 0 AND 6) AS active_days
    FROM users u LEFT JOIN days d ON d.creator_id = u.id
    WHERE u.age BETWEEN 7 AND 37
    GROUP BY u.id
), audience AS (
    SELECT count(*) FILTER (age = 1) AS dau, count(DISTINCT creator_id) FILTER (age <= 30) AS mau,
           count(DISTINCT creator_id) AS ever, count(DISTINCT creator_id) FILTER (age <= 30 AND gap > 30) AS returned
    FROM days
), accounts AS (
    SELECT nullif(count(*), 0) AS registered, count(*) FILTER (age <= 7) AS new_users FROM users
)
SELECT dau, mau, new_users, ever - mau AS churned, returned,
       (SELECT count(*) FROM app_lists WHERE created_at < DATE '2024-03-01') / registered AS avg_lists,
       (SELECT count(*) FROM todos) / registered AS avg_todos,
       dau / nullif(mau, 0) AS stickiness,
       (SELECT 100 * avg(is_finished::INTEGER) FROM todos) AS finished_pct,
       (SELECT count(*) FROM cohort) AS cohort_users,
       (SELECT count(*) FROM cohort WHERE active_days >= 4) AS activated_users
FROM audience POSITIONAL JOIN accounts

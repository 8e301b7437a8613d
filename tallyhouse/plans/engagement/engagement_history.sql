WITH calendar AS (
    SELECT day::DATE AS date FROM generate_series(DATE '2021-03-01', DATE '2024-02-29', INTERVAL 1 DAY) AS g(day)
), days AS (
    SELECT DISTINCT creator_id AS user_id, created_at::DATE AS date FROM app_todos
)
SELECT c.date,
       count(DISTINCT user_id) FILTER (c.date = d.date) AS dau,
       count(DISTINCT user_id) FILTER (c.date - d.date < 7) AS wau,
       count(DISTINCT user_id) FILTER (c.date - d.date < 30) AS mau,
       count(DISTINCT user_id) - mau AS churned,
       dau / nullif(mau, 0) AS stickiness
FROM calendar c LEFT JOIN days d ON d.date <= c.date
GROUP BY c.date

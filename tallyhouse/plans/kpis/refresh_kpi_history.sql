WITH dates AS (
    SELECT CAST(d AS DATE) AS t FROM generate_series(DATE '2021-03-01', DATE '2024-03-01', INTERVAL 1 DAY) AS days(d)
), days AS (
    SELECT creator_id, CAST(created_at AS DATE) AS d, count(*) AS todos, count(*) FILTER (is_finished) AS finished
    FROM app_todos GROUP BY 1, 2
), visits AS (
    SELECT *, d - lag(d) OVER (PARTITION BY creator_id ORDER BY d) AS gap FROM days
), users AS (
    SELECT CAST(registration_dt AS DATE) AS r,
        count(*) FILTER (d - CAST(registration_dt AS DATE) BETWEEN 0 AND 6) >= 4 AS activated
    FROM app_users LEFT JOIN days ON creator_id = id GROUP BY id, 1
), audience AS (
    SELECT t, count(DISTINCT creator_id) AS ever, count(*) FILTER (t - d = 1) AS dau,
        count(DISTINCT creator_id) FILTER (t - d <= 30) AS mau,
        count(DISTINCT creator_id) FILTER (t - d <= 30 AND gap > 30) AS returned,
        coalesce(sum(todos), 0) AS todos, sum(finished) AS finished
    FROM dates LEFT JOIN visits ON d < t GROUP BY t
), accounts AS (
    SELECT t, nullif(count(r), 0) AS users, count(*) FILTER (t - r <= 7) AS new_users,
        count(*) FILTER (t - r BETWEEN 7 AND 37) AS cohort_users,
        count(*) FILTER (t - r BETWEEN 7 AND 37 AND activated) AS activated_users
    FROM dates LEFT JOIN users ON r < t GROUP BY t
), made AS (
    SELECT t, count(id) AS lists FROM dates LEFT JOIN app_lists ON created_at < t GROUP BY t
)
SELECT t AS report_date, dau, mau, new_users, ever - mau AS churned, returned, lists / users AS avg_lists,
    todos / users AS avg_todos, dau / nullif(mau, 0) AS stickiness, 100 * finished / nullif(todos, 0) AS finished_pct,
    cohort_users, activated_users
FROM audience JOIN accounts USING (t) JOIN made USING (t)

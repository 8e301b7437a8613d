WITH months AS (
    SELECT start::DATE AS month FROM generate_series(DATE '2021-03-01', DATE '2024-02-01', INTERVAL 1 MONTH) AS g(start)
), visits AS (
    SELECT DISTINCT creator_id, date_trunc('month', created_at)::DATE AS visited FROM app_todos
), standing AS (
    SELECT month, bool_or(visited = month) AS now, bool_or(visited + INTERVAL 1 MONTH = month) AS just_before,
           bool_or(visited < month) AS ever_before
    FROM months LEFT JOIN visits ON visited <= month
    GROUP BY month, creator_id
)
SELECT month, count(*) FILTER (now) AS active, count(*) FILTER (now AND NOT ever_before) AS new_users,
       count(*) FILTER (now AND just_before) AS retained,
       count(*) FILTER (now AND ever_before AND NOT just_before) AS resurrected,
       count(*) FILTER (just_before AND NOT now) AS lost
FROM standing GROUP BY month

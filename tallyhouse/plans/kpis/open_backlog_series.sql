WITH calendar AS (
    SELECT day::DATE AS date FROM generate_series(DATE '2021-03-01', DATE '2024-02-29', INTERVAL 1 DAY) AS g(day)
), spans AS (
    SELECT created_at::DATE AS opens, CASE WHEN is_finished THEN greatest(created_at, finished_at)::DATE END AS closes
    FROM app_todos
)
SELECT date, count(*) FILTER (opens = date) AS opened, count(*) FILTER (closes = date) AS closed,
       count(opens) FILTER (closes IS NULL OR closes > date) AS backlog
FROM calendar LEFT JOIN spans ON opens <= date
GROUP BY date

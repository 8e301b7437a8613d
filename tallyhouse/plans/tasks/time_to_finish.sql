WITH durations AS (
    SELECT l.title, (epoch_us(t.finished_at) - epoch_us(t.created_at)) / 3600e6 AS hours
    FROM app_todos t JOIN app_lists l ON l.id = t.list_id
    WHERE t.is_finished AND t.finished_at >= t.created_at
)
SELECT title, count(*) AS todos, avg(hours) AS mean_hours,
       list(hours ORDER BY hours)[(count(*) + 1) // 2] AS median_hours,
       list(hours ORDER BY hours)[(9 * count(*) + 9) // 10] AS p90_hours
FROM durations GROUP BY title

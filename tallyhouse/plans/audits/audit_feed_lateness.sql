SELECT arrived_at::DATE AS date, count(*) AS deliveries, count(DISTINCT change_id) AS changes,
       count(DISTINCT change_id) FILTER (arrived_at::DATE > changed_at::DATE) AS late,
       count(DISTINCT change_id) FILTER (is_overtaken) AS overtaken,
       min(created_at)::DATE AS oldest_day
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM todo_changes n WHERE n.id = c.id AND n.change_id > c.change_id AND n.arrived_at < c.arrived_at
    ) AS is_overtaken
    FROM todo_changes c
)
GROUP BY date

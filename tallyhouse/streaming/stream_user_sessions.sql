WITH marked AS (
    SELECT *, coalesce(created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE, true) AS starts
    FROM app_todos WINDOW w AS (PARTITION BY creator_id ORDER BY created_at, id)
), numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY creator_id ORDER BY created_at, id) AS session FROM marked
)
SELECT creator_id AS user_id, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*) AS todos, count(DISTINCT list_id) AS lists
FROM numbered GROUP BY creator_id, session

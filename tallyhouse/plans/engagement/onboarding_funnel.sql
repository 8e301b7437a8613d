WITH members AS (
    SELECT u.id, date_trunc('month', u.registration_dt)::DATE AS cohort_month,
           min(l.created_at) FILTER (l.created_at >= u.registration_dt) AS first_list_at
    FROM app_users u LEFT JOIN app_lists l ON l.creator_id = u.id AND l.created_at < DATE '2024-03-01'
    WHERE u.registration_dt < DATE '2024-03-01'
    GROUP BY u.id, u.registration_dt
), todos AS (
    SELECT * FROM app_todos WHERE created_at < DATE '2024-03-01'
)
SELECT cohort_month, count(DISTINCT m.id) AS registered,
       count(DISTINCT m.id) FILTER (first_list_at IS NOT NULL) AS made_list,
       count(DISTINCT t.creator_id) AS wrote_todo,
       count(DISTINCT t.creator_id)
           FILTER (t.is_finished AND t.finished_at >= t.created_at AND t.finished_at < DATE '2024-03-01')
           AS finished_todo
FROM members m LEFT JOIN todos t ON t.creator_id = m.id AND t.created_at >= m.first_list_at
GROUP BY cohort_month

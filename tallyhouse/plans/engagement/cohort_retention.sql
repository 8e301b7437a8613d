WITH members AS (
    SELECT id, date_trunc('month', registration_dt)::DATE AS cohort_month,
           unnest(generate_series(0, date_diff('month', cohort_month, DATE '2024-02-01')))::INTEGER AS month_offset
    FROM app_users WHERE registration_dt < DATE '2024-03-01'
), visits AS (
    SELECT DISTINCT creator_id, date_trunc('month', created_at)::DATE AS visited FROM app_todos
)
SELECT cohort_month, month_offset, count(*) AS cohort_users, count(visited) AS active_users,
       active_users / cohort_users AS retention
FROM members LEFT JOIN visits ON creator_id = id AND visited = cohort_month + to_months(month_offset)
GROUP BY cohort_month, month_offset

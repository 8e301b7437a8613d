WITH days AS (
    SELECT DISTINCT creator_id AS user_id, created_at::DATE AS date FROM app_todos WHERE created_at < DATE '2024-03-01'
), starts AS (
    SELECT user_id, date AS start FROM days EXCEPT SELECT user_id, date + 1 FROM days
), streaks AS (
    SELECT d.user_id, s.start, count(*) AS length
    FROM days d ASOF JOIN starts s ON d.user_id = s.user_id AND d.date >= s.start
    GROUP BY ALL
)
SELECT user_id, sum(length)::BIGINT AS active_days, max(length) AS longest_streak,
       first(start ORDER BY length DESC, start) AS longest_start,
       coalesce(max(length) FILTER (DATE '2024-03-01' - start = length), 0) AS current_streak
FROM streaks GROUP BY user_id

WITH logins AS (
    SELECT id AS user_id, last_login_dt::DATE AS return_date FROM app_users
    UNION
    SELECT id, last_login_dt::DATE FROM user_changes
)
SELECT user_id, return_date, lag(return_date) OVER (PARTITION BY user_id ORDER BY return_date) AS previous_date,
       (return_date - previous_date)::INTEGER AS gap_days
FROM logins QUALIFY gap_days > 30

WITH states AS (
    SELECT id AS user_id, NULL AS change_id, user_name, email, is_admin, registration_dt AS valid_from FROM app_users
    UNION
    SELECT id, change_id, user_name, email, is_admin, changed_at FROM user_changes
), opened AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY user_id ORDER BY change_id NULLS FIRST)
    QUALIFY user_name IS DISTINCT FROM lag(user_name) OVER w
         OR email IS DISTINCT FROM lag(email) OVER w
         OR is_admin IS DISTINCT FROM lag(is_admin) OVER w
)
SELECT user_id, (row_number() OVER w)::INTEGER AS version, user_name, email, is_admin,
       valid_from, lead(valid_from) OVER w AS valid_to
FROM opened
WINDOW w AS (PARTITION BY user_id ORDER BY change_id NULLS FIRST)

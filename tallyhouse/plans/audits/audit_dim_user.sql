WITH nightly AS (
    SELECT creator_id AS user_id, max(created_at)::DATE AS login,
           count(DISTINCT (created_at::DATE, list_id)) AS lists, count(*) AS finished
    FROM app_todos GROUP BY creator_id
), corrected AS (
    SELECT u.id AS user_id, u.last_login_dt::DATE AS login,
           count(DISTINCT t.list_id) AS lists, count(*) FILTER (t.is_finished) AS finished
    FROM app_users u LEFT JOIN app_todos t ON t.creator_id = u.id GROUP BY ALL
), differences(user_id, column_name, difference) AS (
    SELECT user_id, 'last_login_date', n.login - c.login FROM nightly n JOIN corrected c USING (user_id)
    UNION ALL SELECT user_id, 'total_list', n.lists - c.lists FROM nightly n JOIN corrected c USING (user_id)
    UNION ALL SELECT user_id, 'total_finished_todo', n.finished - c.finished
              FROM nightly n JOIN corrected c USING (user_id)
    UNION ALL SELECT user_id, 'user_id', 1 FROM nightly ANTI JOIN corrected USING (user_id)
    UNION ALL SELECT user_id, 'user_id', -1 FROM corrected ANTI JOIN nightly USING (user_id)
)
SELECT * FROM differences WHERE difference <> 0

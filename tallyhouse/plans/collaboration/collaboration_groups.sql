WITH RECURSIVE written AS (
    SELECT DISTINCT t.creator_id AS a, l.creator_id AS b
    FROM app_todos t JOIN app_lists l ON l.id = t.list_id
    WHERE t.creator_id IN (SELECT id FROM app_users) AND l.creator_id IN (SELECT id FROM app_users)
), links AS (
    SELECT a, b FROM written UNION SELECT b, a FROM written
), labels(user_id, group_id) USING KEY (user_id) AS (
    SELECT id, id FROM app_users
    UNION ALL
    SELECT b, min(changed.group_id)
    FROM labels changed JOIN links ON a = changed.user_id JOIN recurring.labels known ON known.user_id = b
    WHERE changed.group_id < known.group_id
    GROUP BY b
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels

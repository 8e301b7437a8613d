WITH RECURSIVE edges AS (
    SELECT t.creator_id AS a, l.creator_id AS b, count(*) / sum(count(*)) OVER (PARTITION BY t.creator_id) AS share
    FROM app_todos t JOIN app_lists l ON l.id = t.list_id
    WHERE t.creator_id <> l.creator_id
      AND t.creator_id IN (SELECT id FROM app_users) AND l.creator_id IN (SELECT id FROM app_users)
    GROUP BY t.creator_id, l.creator_id
), scores(iteration, user_id, score) AS (
    SELECT 0, id, 1 / count(*) OVER () FROM app_users
    UNION ALL
    SELECT s.iteration + 1, s.user_id,
           0.85 * coalesce(r.received, 0)
               + (0.15 + 0.85 * sum(if(s.user_id IN (SELECT a FROM edges), 0, s.score)) OVER ()) / count(*) OVER ()
    FROM scores s LEFT JOIN (
        SELECT b, sum(score * share) AS received FROM scores JOIN edges ON a = user_id GROUP BY b
    ) r ON r.b = s.user_id
    WHERE s.iteration < 20
)
SELECT user_id, score, (SELECT count(*) FROM edges WHERE b = user_id) AS contributors
FROM scores WHERE iteration = 20

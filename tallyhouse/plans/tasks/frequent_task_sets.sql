WITH baskets AS (
    SELECT count(DISTINCT list_id) AS total, greatest(2, (total + 99) // 100) AS needed FROM app_todos
), items AS (
    SELECT * FROM (SELECT DISTINCT list_id, description FROM app_todos)
    QUALIFY count(*) OVER (PARTITION BY description) >= (SELECT needed FROM baskets)
), pairs AS (
    SELECT a.list_id, a.description AS task_1, b.description AS task_2
    FROM items a JOIN items b ON a.list_id = b.list_id AND a.description < b.description
), sets AS (
    SELECT task_1, task_2, NULL AS task_3 FROM pairs
    UNION ALL
    SELECT task_1, task_2, c.description FROM pairs p JOIN items c ON p.list_id = c.list_id AND task_2 < c.description
)
SELECT task_1, task_2, task_3, count(*) AS lists, count(*) / (SELECT total FROM baskets) AS support
FROM sets GROUP BY task_1, task_2, task_3
HAVING count(*) >= (SELECT needed FROM baskets)

SELECT grain, date_trunc(grain, created_at)::DATE AS period_start, count(*) AS todos,
       count(*) FILTER (is_finished) AS finished,
       count(DISTINCT creator_id) AS active_users, count(DISTINCT list_id) AS lists
FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM app_todos)
GROUP BY ALL

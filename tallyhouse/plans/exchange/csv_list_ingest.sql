WITH matched AS (
    SELECT line_id, regexp_extract(
        line,
        '^(\d{1,18}|"\d{1,18}"),("(?:[^"]|"")+"|[^",]+),(\d{1,10}|"\d{1,10}"),(\d{1,18}|"\d{1,18}")$',
        ['id', 'title', 'created', 'creator']
    ) AS fields
    FROM list_csv_lines
), valid AS (
    SELECT line_id, trim(fields.id, '"')::BIGINT AS id,
           replace(regexp_replace(fields.title, '(?s)^"(.*)"$', '\1'), '""', '"') AS title,
           make_timestamp(trim(fields.created, '"')::BIGINT * 1000000) AS created_at,
           trim(fields.creator, '"')::BIGINT AS creator_id
    FROM matched WHERE fields.id <> ''
)
SELECT *, CASE
    WHEN length(title) > 64 THEN 'too_long'
    WHEN line_id > min(line_id) OVER (PARTITION BY id) THEN 'duplicate'
    WHEN creator_id NOT IN (SELECT id FROM app_users) THEN 'no_parent'
    ELSE 'ok'
END AS status
FROM valid

WITH matched AS (
    SELECT line_id, regexp_extract(
        line,
        '^(\d{1,18}|"\d{1,18}")' || repeat(',("(?:[^"]|"")+"|[^",]+)', 3) || repeat(',(\d{1,10}|"\d{1,10}")', 2)
            || ',(True|False|"True"|"False")$',
        ['id', 'name', 'email', 'password', 'registered', 'login', 'admin']
    ) AS fields
    FROM user_csv_lines
), valid AS (
    SELECT line_id, replace(regexp_replace(COLUMNS(* EXCLUDE (line_id)), '(?s)^"(.*)"$', '\1'), '""', '"')
    FROM (SELECT line_id, unnest(fields) FROM matched WHERE fields.id <> '')
)
SELECT line_id, id::BIGINT AS id, name AS user_name, email, sha256(password) AS password_hash,
       make_timestamp(registered::BIGINT * 1000000) AS registration_dt,
       make_timestamp(login::BIGINT * 1000000) AS last_login_dt, admin = 'True' AS is_admin
FROM valid

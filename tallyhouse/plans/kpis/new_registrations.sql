SELECT DATE '2024-03-01' - 7 AS first_date, DATE '2024-03-01' - 1 AS last_date, count(*) AS new_users
FROM app_users WHERE DATE '2024-03-01' - registration_dt::DATE BETWEEN 1 AND 7

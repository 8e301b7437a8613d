WITH users AS (
    SELECT (max(created_at)::DATE - min(created_at)::DATE)::INTEGER AS lifetime_days,
           max(created_at) < DATE '2024-03-01' - 30 AS gone
    FROM app_todos WHERE created_at < DATE '2024-03-01'
    GROUP BY creator_id
), lifetimes AS (
    SELECT lifetime_days, (sum(count(*)) OVER (ORDER BY lifetime_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (gone) AS churned, count(*) FILTER (NOT gone) AS censored
    FROM users GROUP BY lifetime_days
)
SELECT *, product(1 - churned / at_risk) OVER (ORDER BY lifetime_days) AS survival FROM lifetimes

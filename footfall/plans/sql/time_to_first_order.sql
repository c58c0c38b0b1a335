-- uses: first_visits
WITH orders AS (SELECT uid, min(access_time) AS order_ms FROM event_log WHERE en = 'e_ord' GROUP BY uid),
waits AS (
    SELECT country, order_ms,
           (coalesce(order_ms, (SELECT max(access_time) FROM event_log)) - access_time) // 86400000 AS wait_days
    FROM first_visits LEFT JOIN orders USING (uid)
), days AS (
    SELECT country, wait_days, (sum(count(*)) OVER (PARTITION BY country ORDER BY wait_days DESC))::BIGINT AS at_risk,
           count(order_ms) AS ordered, count(*) - count(order_ms) AS censored
    FROM waits GROUP BY country, wait_days
)
SELECT *, 1 - product(1 - ordered / at_risk) OVER (PARTITION BY country ORDER BY wait_days) AS ordered_share FROM days

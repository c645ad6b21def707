-- Distinct orders and paid orders in every UTC hour of the session period.
WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
), span AS (
    SELECT MIN(CAST(strptime(date, '%Y%m%d') AS DATE)) AS lo, MAX(CAST(strptime(date, '%Y%m%d') AS DATE)) AS hi
    FROM sessions
), hours AS (
    SELECT g.generate_series AS h
    FROM span s, generate_series(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP) + INTERVAL 23 HOUR, INTERVAL 1 HOUR) g
    WHERE s.lo IS NOT NULL
), per_hour AS (
    SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AS h,
           COUNT(DISTINCT order_id) AS orders,
           COUNT(DISTINCT CASE WHEN order_status = 'paid' THEN order_id END) AS paid_orders
    FROM current_lines
    GROUP BY 1
)
SELECT hours.h AT TIME ZONE 'UTC' AS hour_start,
       CAST(COALESCE(p.orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(p.paid_orders, 0) AS BIGINT) AS paid_orders
FROM hours LEFT JOIN per_hour p ON p.h = hours.h

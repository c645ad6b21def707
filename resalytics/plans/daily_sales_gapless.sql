-- Daily post-cancel GMV and orders for every day of the order span, zero on empty days.
WITH current_lines AS (
    SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
), daily AS (
    SELECT d, SUM(gmv) AS gmv, COUNT(DISTINCT order_id) AS orders
    FROM current_lines
    WHERE order_status = 'paid' AND order_product_status <> 'UNAVAILABLE'
    GROUP BY 1
), calendar AS (
    SELECT CAST(g.generate_series AS DATE) AS d
    FROM (SELECT MIN(d) AS lo, MAX(d) AS hi FROM current_lines) s,
         generate_series(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP), INTERVAL 1 DAY) g
    WHERE s.lo IS NOT NULL
)
SELECT c.d AS created_at, CAST(COALESCE(daily.gmv, 0) AS DECIMAL(28, 2)) AS gmv,
       CAST(COALESCE(daily.orders, 0) AS BIGINT) AS orders
FROM calendar c LEFT JOIN daily ON daily.d = c.d

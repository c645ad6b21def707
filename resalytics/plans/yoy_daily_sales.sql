-- Daily post-cancel GMV and orders beside the same calendar date one year earlier.
WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
), daily AS (
    SELECT
        CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d,
        COALESCE(SUM(gmv), 0) AS gmv,
        COUNT(DISTINCT order_id) AS orders
    FROM current_lines
    WHERE order_status = 'paid' AND order_product_status <> 'UNAVAILABLE'
    GROUP BY 1
), both_sides AS (
    SELECT d, gmv, 0 AS gmv_ly, orders, 0 AS orders_ly FROM daily
    UNION ALL
    SELECT CAST(d + INTERVAL 1 YEAR AS DATE), 0, gmv, 0, orders FROM daily
)
SELECT
    d AS created_at,
    CAST(SUM(gmv) AS DECIMAL(28, 2)) AS gmv,
    CAST(SUM(gmv_ly) AS DECIMAL(28, 2)) AS gmv_last_year,
    CAST(SUM(orders) AS BIGINT) AS orders,
    CAST(SUM(orders_ly) AS BIGINT) AS orders_last_year
FROM both_sides
GROUP BY d
ORDER BY d

-- Running post-cancel GMV and orders within each calendar year.
WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
), daily AS (
    SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d,
           COALESCE(SUM(gmv), 0) AS gmv, COUNT(DISTINCT order_id) AS orders
    FROM current_lines
    WHERE order_status = 'paid' AND order_product_status <> 'UNAVAILABLE'
    GROUP BY 1
)
SELECT
    d AS created_at,
    CAST(year(d) AS INTEGER) AS year,
    CAST(SUM(gmv) OVER (PARTITION BY year(d) ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 2)) AS cumulative_gmv,
    CAST(SUM(orders) OVER (PARTITION BY year(d) ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_orders
FROM daily

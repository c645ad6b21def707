-- Monthly mean basket size and value of post-cancel orders.
WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
), baskets AS (
    SELECT order_id, COUNT(DISTINCT order_product_id) AS n_lines, COALESCE(SUM(gmv), 0) AS value,
           MIN(created_at) AS first_at
    FROM current_lines
    WHERE order_status = 'paid' AND order_product_status <> 'UNAVAILABLE'
    GROUP BY 1
)
SELECT CAST(date_trunc('month', CAST(first_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS n_orders,
       AVG(CAST(n_lines AS DOUBLE)) AS avg_lines,
       AVG(CAST(value AS DOUBLE)) AS avg_value
FROM baskets GROUP BY 1

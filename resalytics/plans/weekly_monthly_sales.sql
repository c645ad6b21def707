-- Post-cancel GMV and distinct orders per Saturday-starting week and per month.
WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
), post AS (
    SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d, gmv, order_id
    FROM current_lines
    WHERE order_status = 'paid' AND order_product_status <> 'UNAVAILABLE'
)
SELECT 'week' AS grain, CAST(d - CAST((dayofweek(d) + 1) % 7 AS INTEGER) AS DATE) AS period_start,
       CAST(COALESCE(SUM(gmv), 0) AS DECIMAL(28, 2)) AS gmv, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM post GROUP BY 1, 2
UNION ALL
SELECT 'month', CAST(date_trunc('month', d) AS DATE),
       CAST(COALESCE(SUM(gmv), 0) AS DECIMAL(28, 2)), CAST(COUNT(DISTINCT order_id) AS BIGINT)
FROM post GROUP BY 1, 2

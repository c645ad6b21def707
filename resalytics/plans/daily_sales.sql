-- Post-cancel GMV and distinct orders per UTC order day.
WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
)
SELECT
    CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_at,
    CAST(SUM(gmv) AS DECIMAL(28, 2)) AS gmv,
    CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM current_lines
WHERE order_status = 'paid' AND order_product_status <> 'UNAVAILABLE'
GROUP BY 1

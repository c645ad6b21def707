-- Buyers with at least two distinct post-cancel orders, with their spend.
WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
), buyer_lines AS (
    SELECT * FROM current_lines
    WHERE order_status = 'paid' AND order_product_status <> 'UNAVAILABLE' AND customer_id IS NOT NULL
)
SELECT customer_id, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS n_orders, CAST(SUM(gmv) AS DECIMAL(28, 2)) AS gmv
FROM buyer_lines GROUP BY 1 HAVING COUNT(DISTINCT order_id) >= 2

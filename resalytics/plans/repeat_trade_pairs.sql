-- Buyer and seller pairs trading in several orders, with their refunded lines.
WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
), post AS (
    SELECT * FROM current_lines
    WHERE order_status = 'paid' AND order_product_status <> 'UNAVAILABLE' AND customer_id IS NOT NULL
)
SELECT customer_id, seller_id,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS n_orders,
       CAST(COUNT(DISTINCT order_product_id) AS BIGINT) AS n_lines,
       CAST(COUNT(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM refunds r WHERE r.order_number = p.order_number AND r.sku = p.product_sku)
                           THEN order_product_id END) AS BIGINT) AS n_refunded,
       MIN(created_at) AS first_order_at, MAX(created_at) AS last_order_at
FROM post p
GROUP BY customer_id, seller_id
HAVING COUNT(DISTINCT order_id) >= 2

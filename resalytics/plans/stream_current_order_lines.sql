-- Current order table after the whole stream of versions: per order line the version with the greatest updated_at.
SELECT order_id, order_number, order_product_id, product_sku, customer_id, seller_id, created_at, updated_at,
       gmv, delivery_price, delivery_provider, order_status, order_product_status
FROM order_lines
WHERE order_product_id IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1

-- Clean current order table: good rows only, latest version per order line, with the UTC order date.
SELECT order_id, order_number, order_product_id, product_sku, customer_id, seller_id, created_at, updated_at,
       gmv, delivery_price, delivery_provider, order_status, order_product_status,
       CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS order_date
FROM order_lines
WHERE order_product_id IS NOT NULL AND order_id IS NOT NULL AND created_at IS NOT NULL AND updated_at IS NOT NULL
  AND coalesce(gmv, 0) >= 0 AND coalesce(delivery_price, 0) >= 0
QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1

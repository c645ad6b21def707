-- Current order lines and tickets whose sku is not in the catalogue.
WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
), refs AS (
    SELECT 'order_lines' AS source, product_sku AS sku, order_number FROM current_lines
    UNION ALL
    SELECT 'tickets', sku, ordernumber FROM tickets
)
SELECT source, sku, order_number, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM refs r
WHERE r.sku IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.sku = r.sku)
GROUP BY source, sku, order_number

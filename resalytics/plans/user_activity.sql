-- All-time distinct post-cancel lines each user bought and sold.
WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
), post AS (
    SELECT * FROM current_lines WHERE order_status = 'paid' AND order_product_status <> 'UNAVAILABLE'
), users AS (
    SELECT customer_id AS user_id FROM post WHERE customer_id IS NOT NULL
    UNION SELECT seller_id FROM post WHERE seller_id IS NOT NULL
)
SELECT u.user_id,
       CAST((SELECT COUNT(DISTINCT order_product_id) FROM post WHERE customer_id = u.user_id) AS BIGINT) AS nb_products_bought,
       CAST((SELECT COUNT(DISTINCT order_product_id) FROM post WHERE seller_id = u.user_id) AS BIGINT) AS nb_products_sold
FROM users u

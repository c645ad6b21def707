-- Current version of each order line with its cancel flags.
SELECT
    order_product_id,
    order_id,
    order_status,
    order_product_status,
    (order_status = 'paid' AND order_product_status <> 'UNAVAILABLE') AS is_post_cancel,
    order_status IN ('paid', 'canceled') AS is_pre_cancel
FROM order_lines
QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1

-- In-house post-cancel lines without exactly one pickup and one delivery ticket.
WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
), counted AS (
    SELECT o.order_product_id, o.order_number, o.product_sku,
           CAST(COUNT(CASE WHEN t.shipping_type = 'pickup' THEN 1 END) AS BIGINT) AS n_pickup,
           CAST(COUNT(CASE WHEN t.shipping_type = 'livraison' THEN 1 END) AS BIGINT) AS n_delivery
    FROM current_lines o
    LEFT JOIN tickets t ON t.ordernumber = o.order_number AND t.sku = o.product_sku
    WHERE o.order_status = 'paid' AND o.order_product_status <> 'UNAVAILABLE' AND o.delivery_provider = 'IN_HOUSE'
    GROUP BY 1, 2, 3
)
SELECT * FROM counted WHERE n_pickup <> 1 OR n_delivery <> 1

-- Each current order line with the status its listing had at that moment.
WITH history AS (
    SELECT product_id, (try_strptime(date, '%Y-%m-%dT%H:%M:%S.%gZ') AT TIME ZONE 'UTC') AS since, max(status) AS status
    FROM product_history GROUP BY ALL
), statuses AS (
    SELECT *, lead(since) OVER (PARTITION BY product_id ORDER BY since) AS until FROM history WHERE since IS NOT NULL
), lines AS (
    SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
)
SELECT l.order_product_id, p.product_id, l.created_at AS ordered_at,
       s.status AS status_at_order, s.since AS status_since, s.until AS status_until
FROM lines l
LEFT JOIN (SELECT sku, min(product_id) AS product_id FROM products GROUP BY sku) p ON p.sku = l.product_sku
ASOF LEFT JOIN statuses s ON s.product_id = p.product_id AND l.created_at >= s.since

WITH dates AS (
    WITH exact AS (
        SELECT issues_id, value FROM (
            SELECT issues_id,
                   CASE WHEN new_value = '' THEN old_value ELSE new_value END AS value,
                   row_number() OVER (
                       PARTITION BY issues_id
                       ORDER BY date DESC, CASE WHEN new_value = '' THEN old_value ELSE new_value END DESC NULLS LAST
                   ) AS rn
            FROM ticket_history
            WHERE updated_field = 'Exact date'
        ) WHERE rn = 1
    ), last_change AS (
        SELECT issues_id, MAX(date) AS last_at FROM ticket_history GROUP BY issues_id
    )
    SELECT
        t.issues_id,
        CASE
            WHEN e.value IS NOT NULL THEN
                CASE
                    WHEN regexp_full_match(e.value, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(e.value, '%Y-%m-%d') AS DATE)
                    WHEN regexp_full_match(e.value, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                        THEN CAST(try_strptime(e.value, '%Y-%m-%dT%H:%M:%S') AS DATE)
                END
            ELSE CAST(CAST(l.last_at AT TIME ZONE 'UTC' AS DATE) - INTERVAL 3 DAY AS DATE)
        END AS effective_date,
        CASE WHEN e.value IS NOT NULL THEN 'exact' WHEN l.last_at IS NOT NULL THEN 'fallback' END AS source
    FROM tickets t
    LEFT JOIN exact e ON e.issues_id = t.issues_id
    LEFT JOIN last_change l ON l.issues_id = t.issues_id
)
SELECT l.order_product_id, l.order_id, l.order_number, l.product_sku, l.customer_id, l.seller_id,
    CAST(l.created_at AS DATE) AS order_date, l.gmv, l.delivery_price, l.delivery_provider,
    l.order_status = 'paid' AND l.order_product_status <> 'UNAVAILABLE' AS is_post_cancel,
    p.product_id, CAST(l.created_at AS DATE) - CAST(p.created_at AS DATE) AS days_listed,
    coalesce(r.amount, 0) AS refunded_amount, t.pickup_date, t.delivery_date, coalesce(s.n, 0) AS n_sessions
FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1) l
LEFT JOIN (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY sku ORDER BY product_id) = 1) p
    ON p.sku = l.product_sku
LEFT JOIN (SELECT order_number, sku, sum(amount) AS amount FROM (SELECT DISTINCT * FROM refunds) GROUP BY ALL) r
    ON r.order_number = l.order_number AND r.sku = l.product_sku
LEFT JOIN (
    SELECT t.ordernumber, t.sku, max(d.effective_date) FILTER (t.shipping_type = 'pickup') AS pickup_date,
        max(d.effective_date) FILTER (t.shipping_type = 'livraison') AS delivery_date
    FROM tickets t JOIN dates d USING (issues_id) GROUP BY ALL
) t ON t.ordernumber = l.order_number AND t.sku = l.product_sku
LEFT JOIN (
    SELECT h.transaction.transactionId AS order_id, count(DISTINCT (fullVisitorId, visitId)) AS n
    FROM (SELECT fullVisitorId, visitId, unnest(hits) AS h FROM sessions) GROUP BY ALL
) s ON s.order_id = l.order_id

-- List every calendar month since each seller's first listing, then the sales that fall into it.
WITH current_lines AS (
    SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
),
starts AS (SELECT seller_id, min(created_at) AS start FROM products GROUP BY ALL),
months AS (
    SELECT seller_id, CAST(n AS INTEGER) AS month_no,
        start + to_months(CAST(n AS INTEGER)) AS begins, start + to_months(CAST(n + 1 AS INTEGER)) AS ends
    FROM starts, range(0, 200) AS r(n)
),
observed AS (
    SELECT * FROM months
    WHERE begins >= (SELECT min(created_at) FROM current_lines) AND ends <= (SELECT max(created_at) FROM current_lines)
),
sales AS (
    SELECT o.seller_id, o.month_no, sum(coalesce(l.gmv, 0)) AS gmv
    FROM observed o JOIN current_lines l
        ON l.seller_id = o.seller_id AND l.created_at >= o.begins AND l.created_at < o.ends
    WHERE l.order_status = 'paid' AND l.order_product_status <> 'UNAVAILABLE'
    GROUP BY ALL
)
SELECT o.month_no, count(*) AS sellers, count(s.seller_id) AS active_sellers,
    CAST(coalesce(sum(s.gmv), 0) AS DECIMAL(28, 2)) AS gmv,
    CAST(coalesce(sum(s.gmv), 0) AS DOUBLE) / count(*) AS gmv_per_seller
FROM observed o LEFT JOIN sales s USING (seller_id, month_no)
GROUP BY o.month_no

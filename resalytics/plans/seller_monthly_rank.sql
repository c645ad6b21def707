-- Sellers ranked by monthly post-cancel GMV, ties sharing a rank.
WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
), per_seller AS (
    SELECT CAST(date_trunc('month', CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
           seller_id, CAST(SUM(gmv) AS DECIMAL(28, 2)) AS gmv
    FROM current_lines
    WHERE order_status = 'paid' AND order_product_status <> 'UNAVAILABLE' AND gmv IS NOT NULL
    GROUP BY 1, 2
)
SELECT month, seller_id, gmv, CAST(rank() OVER (PARTITION BY month ORDER BY gmv DESC) AS INTEGER) AS rank
FROM per_seller

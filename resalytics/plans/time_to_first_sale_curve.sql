-- Listings sold within each threshold of 1 to 60 days after being listed.
WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
), first_sale AS (
    SELECT product_sku, MIN(created_at) AS first_at
    FROM current_lines
    WHERE order_status = 'paid' AND order_product_status <> 'UNAVAILABLE'
    GROUP BY 1
), lags AS (
    SELECT p.sku,
           CAST(f.first_at AT TIME ZONE 'UTC' AS DATE) - CAST(p.created_at AT TIME ZONE 'UTC' AS DATE) AS diff
    FROM products p LEFT JOIN first_sale f ON f.product_sku = p.sku
), thresholds AS (
    SELECT CAST(t.range AS INTEGER) AS days FROM range(1, 61) t WHERE EXISTS (SELECT 1 FROM products)
)
SELECT t.days, CAST(COUNT(DISTINCT CASE WHEN l.diff <= t.days THEN l.sku END) AS BIGINT) AS n_entities
FROM thresholds t, lags l
GROUP BY t.days
ORDER BY t.days

-- Each seller's best-selling listing by post-cancel GMV; ties go to the smallest sku.
WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
), per_listing AS (
    SELECT seller_id, product_sku, CAST(SUM(gmv) AS DECIMAL(28, 2)) AS gmv,
           CAST(COUNT(DISTINCT order_product_id) AS BIGINT) AS n_lines
    FROM current_lines
    WHERE order_status = 'paid' AND order_product_status <> 'UNAVAILABLE' AND gmv IS NOT NULL
    GROUP BY 1, 2
)
SELECT seller_id, product_sku, gmv, n_lines FROM per_listing
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY gmv DESC, product_sku ASC) = 1

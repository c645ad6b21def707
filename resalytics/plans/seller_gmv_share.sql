-- Each seller's share of monthly post-cancel GMV.
WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
), per_seller AS (
    SELECT CAST(date_trunc('month', CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
           seller_id, SUM(gmv) AS gmv
    FROM current_lines
    WHERE order_status = 'paid' AND order_product_status <> 'UNAVAILABLE' AND gmv IS NOT NULL
    GROUP BY 1, 2
), with_total AS (
    SELECT *, SUM(gmv) OVER (PARTITION BY month) AS month_gmv FROM per_seller
)
SELECT month, seller_id, CAST(gmv AS DECIMAL(28, 2)) AS gmv, CAST(month_gmv AS DECIMAL(28, 2)) AS month_gmv,
       CASE WHEN month_gmv <> 0 THEN CAST(gmv AS DOUBLE) / CAST(month_gmv AS DOUBLE) END AS share
FROM with_total

-- Recency, frequency and monetary value of each buyer before 2022-01-01.
WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
), buyer_lines AS (
    SELECT * FROM current_lines
    WHERE order_status = 'paid' AND order_product_status <> 'UNAVAILABLE' AND customer_id IS NOT NULL
)
SELECT customer_id,
       CAST(DATE '2022-01-01' - MAX(CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS recency_days,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS frequency,
       CAST(COALESCE(SUM(gmv), 0) AS DECIMAL(28, 2)) AS monetary
FROM buyer_lines
WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) < DATE '2022-01-01'
GROUP BY 1

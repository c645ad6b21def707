-- Monthly refunded lines and amounts per reason, against all lines ordered that month.
WITH current_lines AS (
    SELECT *, CAST(date_trunc('month', CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
), matched AS (
    SELECT DISTINCT r.*, o.order_product_id, o.month
    FROM (SELECT DISTINCT * FROM refunds) r
    JOIN current_lines o ON o.order_number = r.order_number AND o.product_sku = r.sku
), amounts AS (
    SELECT month, type, SUM(amount) AS amount FROM (
        SELECT DISTINCT month, order_number, sku, type, respo, date, amount FROM matched
    ) GROUP BY ALL
), month_lines AS (
    SELECT month, COUNT(*) AS n FROM current_lines GROUP BY month
)
SELECT m.month, m.type, CAST(COUNT(DISTINCT m.order_product_id) AS BIGINT) AS n_refunded_lines,
       CAST(a.amount AS DECIMAL(28, 2)) AS refunded_amount,
       CAST(COUNT(DISTINCT m.order_product_id) AS DOUBLE) / ml.n AS share
FROM matched m
JOIN amounts a ON a.month = m.month AND a.type = m.type
JOIN month_lines ml ON ml.month = m.month
GROUP BY m.month, m.type, a.amount, ml.n

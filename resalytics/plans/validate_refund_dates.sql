-- Every distinct refund with its parsed date and the first problem found.
WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
), first_order AS (
    SELECT order_number, product_sku, MIN(created_at) AS first_at FROM current_lines GROUP BY ALL
), rows AS (
    SELECT DISTINCT * FROM refunds
), parsed AS (
    SELECT r.*, CASE WHEN regexp_full_match(r.date, '\d{1,2}/\d{1,2}/\d{4}')
                     THEN CAST(try_strptime(r.date, '%d/%m/%Y') AS DATE) END AS refund_date,
           f.first_at
    FROM rows r LEFT JOIN first_order f ON f.order_number = r.order_number AND f.product_sku = r.sku
)
SELECT order_number, sku, type, respo, date, amount, refund_date,
       CASE
           WHEN date IS NULL OR trim(date) = '' THEN 'missing'
           WHEN refund_date IS NULL THEN 'bad_format'
           WHEN first_at IS NULL THEN 'unknown_order'
           WHEN refund_date < CAST(first_at AT TIME ZONE 'UTC' AS DATE) THEN 'before_order'
       END AS problem
FROM parsed

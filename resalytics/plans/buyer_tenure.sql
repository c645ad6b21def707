-- Per buyer: first and last post-cancel order with days, months crossed and whole years between.
WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
), buyer_lines AS (
    SELECT * FROM current_lines
    WHERE order_status = 'paid' AND order_product_status <> 'UNAVAILABLE' AND customer_id IS NOT NULL
)
, spans AS (
    SELECT customer_id, MIN(created_at) AS first_order_at, MAX(created_at) AS last_order_at FROM buyer_lines GROUP BY 1
)
SELECT customer_id, first_order_at, last_order_at,
       CAST(floor((epoch_us(last_order_at) - epoch_us(first_order_at)) / 86400000000.0) AS BIGINT) AS days_between,
       CAST((year(last_order_at AT TIME ZONE 'UTC') * 12 + month(last_order_at AT TIME ZONE 'UTC'))
          - (year(first_order_at AT TIME ZONE 'UTC') * 12 + month(first_order_at AT TIME ZONE 'UTC')) AS INTEGER) AS months_crossed,
       CAST(year(last_order_at AT TIME ZONE 'UTC') - year(first_order_at AT TIME ZONE 'UTC')
          - CASE WHEN (first_order_at AT TIME ZONE 'UTC')
                      + to_years(CAST(year(last_order_at AT TIME ZONE 'UTC') - year(first_order_at AT TIME ZONE 'UTC') AS INTEGER))
                      <= (last_order_at AT TIME ZONE 'UTC') THEN 0 ELSE 1 END AS INTEGER) AS whole_years
FROM spans

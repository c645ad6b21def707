-- Days each product stayed listed before it first sold out or was removed.
WITH ends AS (
    SELECT product_id, status, (try_strptime(date, '%Y-%m-%dT%H:%M:%S.%gZ') AT TIME ZONE 'UTC') AS event_at FROM product_history
    WHERE status IN ('sold_out', 'removed_by_seller') AND (try_strptime(date, '%Y-%m-%dT%H:%M:%S.%gZ') AT TIME ZONE 'UTC') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_at ASC, status DESC) = 1
)
SELECT p.product_id, e.status AS end_status, e.event_at AS ended_at,
       CAST(floor((epoch_us(e.event_at) - epoch_us(p.created_at)) / 86400000000.0) AS BIGINT) AS days_listed
FROM products p JOIN ends e ON e.product_id = p.product_id

-- Status of every product on 2021-07-01 00:00 UTC, from its history.
WITH hist AS (
    SELECT product_id, status, (try_strptime(date, '%Y-%m-%dT%H:%M:%S.%gZ') AT TIME ZONE 'UTC') AS event_at FROM product_history
), latest AS (
    SELECT product_id, status, event_at FROM hist
    WHERE event_at IS NOT NULL AND event_at <= TIMESTAMPTZ '2021-07-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_at DESC, status DESC) = 1
)
SELECT p.product_id, l.status AS status_as_of, l.event_at AS changed_at
FROM products p LEFT JOIN latest l ON l.product_id = p.product_id

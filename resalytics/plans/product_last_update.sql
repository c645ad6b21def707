-- Time and status of each product's latest history row.
WITH hist AS (
    SELECT product_id, status, (try_strptime(date, '%Y-%m-%dT%H:%M:%S.%gZ') AT TIME ZONE 'UTC') AS event_at FROM product_history
)
SELECT product_id,
       MAX(event_at) AS last_status_update_date,
       (SELECT h2.status FROM hist h2 WHERE h2.product_id = h.product_id AND h2.event_at IS NOT NULL
        ORDER BY h2.event_at DESC, h2.status DESC LIMIT 1) AS last_status
FROM hist h
GROUP BY product_id

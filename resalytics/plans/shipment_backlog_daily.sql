-- Look at every line on every day of the calendar.
WITH dates AS (
    WITH exact AS (
        SELECT issues_id, value FROM (
            SELECT issues_id,
                   CASE WHEN new_value = '' THEN old_value ELSE new_value END AS value,
                   row_number() OVER (
                       PARTITION BY issues_id
                       ORDER BY date DESC, CASE WHEN new_value = '' THEN old_value ELSE new_value END DESC NULLS LAST
                   ) AS rn
            FROM ticket_history
            WHERE updated_field = 'Exact date'
        ) WHERE rn = 1
    ), last_change AS (
        SELECT issues_id, MAX(date) AS last_at FROM ticket_history GROUP BY issues_id
    )
    SELECT
        t.issues_id,
        CASE
            WHEN e.value IS NOT NULL THEN
                CASE
                    WHEN regexp_full_match(e.value, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(e.value, '%Y-%m-%d') AS DATE)
                    WHEN regexp_full_match(e.value, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                        THEN CAST(try_strptime(e.value, '%Y-%m-%dT%H:%M:%S') AS DATE)
                END
            ELSE CAST(CAST(l.last_at AT TIME ZONE 'UTC' AS DATE) - INTERVAL 3 DAY AS DATE)
        END AS effective_date,
        CASE WHEN e.value IS NOT NULL THEN 'exact' WHEN l.last_at IS NOT NULL THEN 'fallback' END AS source
    FROM tickets t
    LEFT JOIN exact e ON e.issues_id = t.issues_id
    LEFT JOIN last_change l ON l.issues_id = t.issues_id
),
legs AS (
    SELECT t.ordernumber, t.sku, t.shipping_type,
        min(d.effective_date) FILTER (t.shipping_status IN ('done', 'archived')) AS done_on,
        count(*) FILTER (t.shipping_status IN ('done', 'archived')) AS n_done,
        count(*) FILTER (t.shipping_status NOT IN ('canceled', 'broken')) AS n_alive
    FROM tickets t JOIN dates d USING (issues_id)
    GROUP BY ALL
),
usable AS (SELECT * FROM legs WHERE n_alive > 0 AND (n_done = 0 OR done_on IS NOT NULL)),
lines AS (
    SELECT l.order_product_id, CAST(l.created_at AS DATE) AS ordered, p.done_on AS picked_up, v.done_on AS delivered
    FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1) l
    JOIN usable p ON p.ordernumber = l.order_number AND p.sku = l.product_sku AND p.shipping_type = 'pickup'
    JOIN usable v ON v.ordernumber = l.order_number AND v.sku = l.product_sku AND v.shipping_type = 'livraison'
    WHERE l.order_status = 'paid' AND l.order_product_status <> 'UNAVAILABLE' AND l.delivery_provider = 'IN_HOUSE'
),
days AS (
    SELECT CAST(unnest(generate_series(min(ordered), max(ordered), INTERVAL 1 DAY)) AS DATE) AS day FROM lines
)
SELECT d.day,
    count(l.ordered) FILTER (l.picked_up IS NULL OR l.picked_up > d.day) AS awaiting_pickup,
    count(l.ordered) FILTER (l.picked_up <= d.day) AS underway,
    avg(d.day - l.ordered) AS mean_age_days
FROM days d LEFT JOIN lines l ON l.ordered <= d.day AND (l.delivered IS NULL OR l.delivered > d.day)
GROUP BY d.day

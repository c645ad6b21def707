-- For each month and week, look up the version of every line that stood at that moment.
WITH versions AS (
    SELECT DISTINCT order_product_id, updated_at, created_at, gmv, order_status, order_product_status FROM order_lines
),
lines AS (
    SELECT order_product_id, arg_max(created_at, updated_at) AS ordered_at FROM versions GROUP BY ALL
),
months AS (
    SELECT DISTINCT CAST(date_trunc('month', ordered_at) AS DATE) AS order_month FROM lines
),
weeks AS (
    SELECT order_month, CAST(w AS INTEGER) AS weeks_since
    FROM months, range(1, 400) AS r(w)
    WHERE order_month + INTERVAL 1 MONTH + to_days(CAST(7 * w AS INTEGER)) <= (SELECT max(updated_at) FROM order_lines)
),
standing AS (
    SELECT w.order_month, w.weeks_since, l.order_product_id,
        arg_max(CASE WHEN v.order_status = 'paid' AND v.order_product_status <> 'UNAVAILABLE' THEN coalesce(v.gmv, 0) ELSE 0 END, v.updated_at) AS gmv
    FROM weeks w
    JOIN lines l ON CAST(date_trunc('month', l.ordered_at) AS DATE) = w.order_month
    JOIN versions v ON v.order_product_id = l.order_product_id
        AND v.updated_at <= l.ordered_at + to_days(7 * w.weeks_since)
    GROUP BY ALL
),
figures AS (
    SELECT w.order_month, w.weeks_since, CAST(coalesce(sum(s.gmv), 0) AS DECIMAL(28, 2)) AS gmv
    FROM weeks w LEFT JOIN standing s USING (order_month, weeks_since)
    GROUP BY ALL
)
SELECT f.order_month, f.weeks_since, f.gmv, CAST(f.gmv AS DOUBLE) / nullif(CAST(first.gmv AS DOUBLE), 0) AS retained
FROM figures f JOIN figures first ON first.order_month = f.order_month AND first.weeks_since = 1

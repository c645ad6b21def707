-- Each day's post-cancel GMV beside the best day's GMV and date.
WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
), daily AS (
    SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_at, SUM(gmv) AS gmv
    FROM current_lines
    WHERE order_status = 'paid' AND order_product_status <> 'UNAVAILABLE'
    GROUP BY 1
    HAVING SUM(gmv) IS NOT NULL
), record AS (
    SELECT gmv AS record_gmv, created_at AS record_date FROM daily ORDER BY gmv DESC, created_at ASC LIMIT 1
)
SELECT d.created_at, CAST(d.gmv AS DECIMAL(28, 2)) AS gmv, CAST(r.record_gmv AS DECIMAL(28, 2)) AS record_gmv,
       r.record_date,
       CASE WHEN r.record_gmv <> 0 THEN CAST(d.gmv AS DOUBLE) / CAST(r.record_gmv AS DOUBLE) END AS ratio
FROM daily d, record r

-- Paid orders of the session period that no session hit reported.
WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
), span AS (
    SELECT MIN(CAST(try_strptime(date, '%Y%m%d') AS DATE)) AS lo, MAX(CAST(try_strptime(date, '%Y%m%d') AS DATE)) AS hi FROM sessions
), reported AS (
    SELECT DISTINCT h."transaction".transactionId AS order_id FROM (SELECT unnest(hits) AS h FROM sessions)
    WHERE h."transaction".transactionId IS NOT NULL
)
SELECT o.order_id, MIN(o.created_at) AS created_at, CAST(COUNT(DISTINCT o.order_product_id) AS BIGINT) AS n_lines,
       CAST(SUM(o.gmv) AS DECIMAL(28, 2)) AS gmv
FROM current_lines o, span
WHERE o.order_status = 'paid'
  AND CAST(o.created_at AT TIME ZONE 'UTC' AS DATE) BETWEEN span.lo AND span.hi
  AND o.order_id NOT IN (SELECT order_id FROM reported)
GROUP BY o.order_id

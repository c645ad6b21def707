-- Buyers by month of first post-cancel order and how many ordered again in each later month.
WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
), buyer_lines AS (
    SELECT * FROM current_lines
    WHERE order_status = 'paid' AND order_product_status <> 'UNAVAILABLE' AND customer_id IS NOT NULL
)
, months AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month
    FROM buyer_lines
), cohorts AS (
    SELECT customer_id, MIN(month) AS cohort FROM months GROUP BY 1
), grid AS (
    SELECT DISTINCT c.cohort, CAST(g.k AS INTEGER) AS month_offset
    FROM cohorts c,
         range(0, (SELECT (year(MAX(month)) * 12 + month(MAX(month))) FROM months) - (year(c.cohort) * 12 + month(c.cohort)) + 1) g(k)
), activity AS (
    SELECT c.cohort, CAST((year(m.month) * 12 + month(m.month)) - (year(c.cohort) * 12 + month(c.cohort)) AS INTEGER) AS month_offset,
           COUNT(DISTINCT m.customer_id) AS buyers
    FROM months m JOIN cohorts c USING (customer_id)
    GROUP BY 1, 2
)
SELECT g.cohort, g.month_offset, CAST(s.buyers AS BIGINT) AS cohort_size,
       CAST(COALESCE(a.buyers, 0) AS BIGINT) AS buyers,
       CAST(COALESCE(a.buyers, 0) AS DOUBLE) / s.buyers AS retention
FROM grid g
LEFT JOIN activity a ON a.cohort = g.cohort AND a.month_offset = g.month_offset
JOIN activity s ON s.cohort = g.cohort AND s.month_offset = 0

WITH totals AS (
    SELECT order_id, CAST(min(created_at) AS DATE) AS created_at, sum(coalesce(gmv, 0)) AS gmv
    FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1)
    WHERE order_status = 'paid' AND order_product_status <> 'UNAVAILABLE'
    GROUP BY order_id
),
reported AS (
    SELECT DISTINCT fullVisitorId, visitId, visitStartTime, h.transaction.transactionId AS order_id
    FROM (SELECT fullVisitorId, visitId, visitStartTime, unnest(hits) AS h FROM sessions)
),
owners AS (
    SELECT r.*, t.created_at, t.gmv FROM reported r JOIN totals t USING (order_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY visitStartTime, fullVisitorId, visitId) = 1
),
credited AS (
    SELECT o.order_id, o.created_at, o.gmv, c.medium
    FROM owners o LEFT JOIN (
        SELECT s.fullVisitorId, s.visitId, s.visitStartTime, m.medium
        FROM sessions s JOIN session_sources m USING (fullVisitorId, visitId)
        WHERE m.medium IS NOT NULL AND m.medium <> '(none)'
    ) c ON c.fullVisitorId = o.fullVisitorId
        AND c.visitStartTime BETWEEN o.visitStartTime - 30 * 86400 AND o.visitStartTime
    QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY c.visitStartTime DESC NULLS LAST, c.visitId DESC) = 1
)
SELECT created_at, coalesce(medium, '(none)') AS medium, count(*) AS orders, CAST(sum(gmv) AS DECIMAL(28, 2)) AS gmv
FROM credited GROUP BY ALL

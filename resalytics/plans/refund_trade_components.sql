-- Users linked by refunded trades (buyer to seller of a current post-cancel line with an in-scope refund),
-- grouped into connected sets named by their smallest user id.
WITH RECURSIVE current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
), refunded AS (
    SELECT DISTINCT order_number, sku FROM refunds
    WHERE respo IS NOT NULL AND lower(respo) NOT IN ('plateforme', 'transporteur')
      AND type IN ('Rétractation avant expédition', 'Livraison impossible',
                   'Rétractation / Indispo', 'Dégradation avant expédition')
), edges AS (
    SELECT DISTINCT l.customer_id AS a, l.seller_id AS b
    FROM current_lines l JOIN refunded r ON r.order_number = l.order_number AND r.sku = l.product_sku
    WHERE l.order_status = 'paid' AND l.order_product_status <> 'UNAVAILABLE'
      AND l.customer_id IS NOT NULL AND l.seller_id IS NOT NULL
), links AS (
    SELECT a AS x, b AS y FROM edges UNION SELECT b, a FROM edges
), reach(start, node) AS (
    SELECT x, x FROM links
    UNION
    SELECT r.start, k.y FROM reach r JOIN links k ON k.x = r.node
), comp AS (
    SELECT start AS user_id, MIN(node) AS component_id FROM reach GROUP BY start
)
SELECT user_id, component_id, CAST(COUNT(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size
FROM comp

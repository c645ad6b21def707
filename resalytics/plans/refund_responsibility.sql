-- In-scope refunds with the responsible party and the user held responsible.
WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_product_id ORDER BY updated_at DESC) = 1
), post AS (
    SELECT * FROM current_lines WHERE order_status = 'paid' AND order_product_status <> 'UNAVAILABLE'
), scoped AS (
    SELECT DISTINCT * FROM refunds
    WHERE respo IS NOT NULL AND lower(respo) NOT IN ('plateforme', 'transporteur')
      AND type IN ('Rétractation avant expédition', 'Livraison impossible', 'Rétractation / Indispo',
                   'Dégradation avant expédition')
), matched AS (
    SELECT s.*,
           CASE WHEN lower(s.respo) = 'client' THEN 'buyer' WHEN lower(s.respo) = 'vendeur' THEN 'seller' END AS party,
           CASE WHEN lower(s.respo) = 'client' THEN o.customer_id WHEN lower(s.respo) = 'vendeur' THEN o.seller_id END AS user_id,
           o.order_product_id, o.gmv, CAST(o.created_at AT TIME ZONE 'UTC' AS DATE) AS order_date
    FROM scoped s LEFT JOIN post o ON o.order_number = s.order_number AND o.product_sku = s.sku
)
SELECT DISTINCT order_number, sku, type, respo, party, user_id FROM matched

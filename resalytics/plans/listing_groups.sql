-- Groups of two or more skus listing the same object, with first and latest listing.
SELECT slug_fr, seller_id, color_id, price_value_eur, product_height, product_width,
       arg_min(sku, (created_at, sku)) AS first_sku,
       arg_min(sku, (-epoch_us(created_at), sku)) AS latest_sku,
       CAST(COUNT(DISTINCT sku) AS BIGINT) AS n_listings,
       CAST(COUNT(DISTINCT CASE WHEN status = 'sold_out' THEN sku END) AS BIGINT) AS n_sold_out
FROM products
WHERE slug_fr IS NOT NULL AND seller_id IS NOT NULL AND color_id IS NOT NULL
  AND price_value_eur IS NOT NULL AND product_height IS NOT NULL AND product_width IS NOT NULL
GROUP BY slug_fr, seller_id, color_id, price_value_eur, product_height, product_width
HAVING COUNT(DISTINCT sku) >= 2

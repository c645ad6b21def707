-- Pairs of a listing and each later listing of the same object under another sku.
SELECT DISTINCT a.sku, b.sku AS sku_reposted
FROM products a
JOIN products b
  ON a.slug_fr = b.slug_fr AND a.seller_id = b.seller_id AND a.color_id = b.color_id
 AND a.price_value_eur = b.price_value_eur AND a.product_height = b.product_height
 AND a.product_width = b.product_width AND a.sku <> b.sku AND a.created_at < b.created_at

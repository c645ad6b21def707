-- Distinct history rows whose product is not in the catalogue.
SELECT DISTINCT h.product_id, h.date, h.status
FROM product_history h
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = h.product_id)

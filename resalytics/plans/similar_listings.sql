-- Compare every sold-out listing with every published one.
WITH listings AS (
    SELECT product_id, status, price_value_eur,
        list_distinct(list_filter(string_split(slug_fr, '-'), lambda w: w <> '')) AS words
    FROM products
),
pairs AS (
    SELECT s.product_id, p.product_id AS similar_product_id, abs(p.price_value_eur - s.price_value_eur) AS apart,
        len(list_intersect(s.words, p.words)) AS shared, len(s.words) + len(p.words) AS total
    FROM listings s, listings p
    WHERE s.status = 'sold_out' AND p.status = 'published'
),
ranked AS (
    SELECT product_id, similar_product_id, shared / (total - shared) AS similarity,
        row_number() OVER (PARTITION BY product_id ORDER BY shared / (total - shared) DESC, apart, similar_product_id) AS rank
    FROM pairs WHERE shared > 0
)
SELECT product_id, rank, similar_product_id, similarity FROM ranked WHERE rank <= 5

WITH hits AS (
    SELECT fullVisitorId, visitId, date, unnest(hits) AS h FROM sessions WHERE starts_with(table_suffix, 'intraday')
),
pages AS (
    SELECT DISTINCT fullVisitorId, visitId, h.hitNumber AS n,
        coalesce(regexp_matches(h.page.pagePathLevel1, '/meubles|^/(search|nouveaux-produits|chaises|mobilier-de-jardin-terrasse|decorer|art|kids|selections|eclairer|furniture|lighting|decor|seating|new-products|garden-accessories)'), false) AS catalogue,
        coalesce(h.type = 'PAGE' AND h.page.pagePathLevel1 IN ('/produit/', '/product/'), false) AS product
    FROM hits
),
tagged AS (
    SELECT DISTINCT fullVisitorId, visitId, date, n,
        CASE variant WHEN '0' THEN 'Reference' WHEN '1' THEN 'Variant_leaf_only' WHEN '2' THEN 'Variant_leaf_and_cat' END AS user_type
    FROM (
        SELECT fullVisitorId, visitId, date, h.hitNumber AS n, e.experimentId AS id, e.experimentVariant AS variant
        FROM (SELECT *, unnest(h.experiment) AS e FROM hits)
    ) WHERE id = 'Xq7LmR2dTzaW9pKe0vBnYc'
),
marked AS (
    SELECT t.*,
        EXISTS (FROM pages p WHERE p.fullVisitorId = t.fullVisitorId AND p.visitId = t.visitId AND p.n = t.n AND p.catalogue) AS catalogue,
        EXISTS (FROM pages p WHERE p.fullVisitorId = t.fullVisitorId AND p.visitId = t.visitId AND p.n = t.n - 1 AND p.product) AS beside
    FROM tagged t
)
SELECT CAST(try_strptime(date, '%Y%m%d') AS DATE) AS created_at, user_type,
    count(DISTINCT fullVisitorId) FILTER (catalogue) AS unique_viewers,
    count(DISTINCT fullVisitorId) FILTER (catalogue) AS unique_viewers_relevant,
    count(DISTINCT (fullVisitorId, visitId, n)) FILTER (catalogue) AS nb_catalogue_pages,
    count(DISTINCT (fullVisitorId, visitId, n)) FILTER (catalogue AND beside) AS nb_product_pages
FROM marked GROUP BY ALL

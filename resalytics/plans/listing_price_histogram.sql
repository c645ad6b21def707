-- Listings per 25 EUR price band below 1000 EUR, plus one band from 1000 EUR up.
WITH bands AS (
    SELECT CAST(i * 25.0 AS DOUBLE) AS band_low FROM range(0, 40) t(i)
    UNION ALL SELECT 1000.0
), priced AS (
    SELECT CASE WHEN CAST(price_value_eur AS DOUBLE) >= 1000.0 THEN 1000.0
                ELSE floor(CAST(price_value_eur AS DOUBLE) / 25.0) * 25.0 END AS band_low,
           status
    FROM products WHERE price_value_eur IS NOT NULL
)
SELECT b.band_low,
       CAST(COUNT(p.band_low) AS BIGINT) AS n_listings,
       CAST(COUNT(CASE WHEN p.status = 'sold_out' THEN 1 END) AS BIGINT) AS n_sold_out
FROM bands b LEFT JOIN priced p ON p.band_low = b.band_low
GROUP BY b.band_low

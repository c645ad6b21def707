-- Session rows failing a check, first check that applies: repeat, bad_date, misfiled, no_hits.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY fullVisitorId, visitId, table_suffix ORDER BY visitStartTime) AS copy
    FROM sessions
)
SELECT fullVisitorId, visitId, date, table_suffix,
    CASE
        WHEN copy > 1 THEN 'repeat'
        WHEN try_strptime(date, '%Y%m%d') IS NULL OR NOT regexp_full_match(date, '\d{8}') THEN 'bad_date'
        WHEN date <> right(table_suffix, 8) THEN 'misfiled'
        WHEN hits IS NULL OR len(hits) = 0 THEN 'no_hits'
    END AS problem
FROM numbered
WHERE copy > 1
   OR try_strptime(date, '%Y%m%d') IS NULL OR NOT regexp_full_match(date, '\d{8}')
   OR date <> right(table_suffix, 8)
   OR hits IS NULL OR len(hits) = 0

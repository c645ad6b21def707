-- Moves from one first-level page path to the next between consecutive PAGE hits of a session row.
WITH rows AS (
    SELECT DISTINCT fullVisitorId, visitId, table_suffix, date, hits FROM sessions
), pages AS (
    SELECT fullVisitorId, visitId, table_suffix, date, h.hitNumber AS n, h.page.pagePathLevel1 AS path
    FROM (SELECT *, unnest(hits) AS h FROM rows)
    WHERE h.type = 'PAGE'
), moves AS (
    SELECT fullVisitorId, visitId, date, path AS from_path,
           lead(path) OVER (PARTITION BY fullVisitorId, visitId, table_suffix ORDER BY n) AS to_path,
           lead(n) OVER (PARTITION BY fullVisitorId, visitId, table_suffix ORDER BY n) AS next_n
    FROM pages
)
SELECT from_path, to_path, CAST(COUNT(*) AS BIGINT) AS n,
       CAST(COUNT(DISTINCT (fullVisitorId, visitId, date)) AS BIGINT) AS n_sessions
FROM moves WHERE next_n IS NOT NULL
GROUP BY from_path, to_path

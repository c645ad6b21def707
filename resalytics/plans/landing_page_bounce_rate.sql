-- Per day and landing path: sessions, single-page sessions and bounce rate.
WITH rows AS (
    SELECT DISTINCT fullVisitorId, visitId, table_suffix, date, hits FROM sessions
), pages AS (
    SELECT fullVisitorId, visitId, table_suffix, date, h.hitNumber AS n, h.page.pagePathLevel1 AS path
    FROM (SELECT *, unnest(hits) AS h FROM rows) WHERE h.type = 'PAGE'
), per_session AS (
    SELECT fullVisitorId, visitId, table_suffix, date, arg_min(path, n) AS landing_path, COUNT(*) AS n_pages
    FROM pages GROUP BY ALL
)
SELECT CAST(try_strptime(date, '%Y%m%d') AS DATE) AS date, landing_path,
       CAST(COUNT(*) AS BIGINT) AS sessions,
       CAST(COUNT(CASE WHEN n_pages = 1 THEN 1 END) AS BIGINT) AS bounces,
       CAST(COUNT(CASE WHEN n_pages = 1 THEN 1 END) AS DOUBLE) / COUNT(*) AS bounce_rate
FROM per_session GROUP BY 1, 2

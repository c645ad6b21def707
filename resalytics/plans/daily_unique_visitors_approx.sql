-- Distinct visitors and hits per day and content group, repeated session rows counted once.
WITH hits AS (
    SELECT DISTINCT s.fullVisitorId, s.visitId, s.table_suffix, s.date,
           h.hitNumber, h.contentGroup.contentGroup5 AS content_group
    FROM sessions s, unnest(s.hits) AS u(h)
)
SELECT CAST(try_strptime(date, '%Y%m%d') AS DATE) AS date, content_group,
       CAST(COUNT(DISTINCT fullVisitorId) AS BIGINT) AS visitors,
       CAST(COUNT(*) AS BIGINT) AS hits
FROM hits
GROUP BY 1, 2

-- Visitors of each pair of content groups over the last seven days. The report
-- counts exactly as long as two groups have up to 32,768 visitors together.
WITH seen AS (
    SELECT DISTINCT
        CAST(strptime(s.date, '%Y%m%d') AS DATE) AS day,
        s.fullVisitorId AS visitor,
        h.hit.contentGroup.contentGroup5 AS content_group
    FROM sessions s, UNNEST(s.hits) AS h(hit)
    WHERE h.hit.contentGroup.contentGroup5 IS NOT NULL
),
calendar AS (
    SELECT CAST(UNNEST(generate_series(
        MIN(strptime(date, '%Y%m%d')), MAX(strptime(date, '%Y%m%d')), INTERVAL 1 DAY)) AS DATE) AS last_day
    FROM sessions
),
in_run AS (
    SELECT DISTINCT c.last_day, s.content_group, s.visitor
    FROM calendar c JOIN seen s ON s.day BETWEEN c.last_day - 6 AND c.last_day
),
groups AS (SELECT DISTINCT last_day, content_group FROM in_run),
shared AS (
    SELECT a.last_day, a.content_group AS group_a, b.content_group AS group_b, COUNT(*) AS visitors
    FROM in_run a JOIN in_run b ON a.last_day = b.last_day AND a.visitor = b.visitor
    GROUP BY ALL
)
SELECT a.last_day, a.content_group AS group_a, b.content_group AS group_b, COALESCE(s.visitors, 0) AS visitors
FROM groups a
JOIN groups b ON a.last_day = b.last_day AND a.content_group <= b.content_group
LEFT JOIN shared s ON s.last_day = a.last_day AND s.group_a = a.content_group AND s.group_b = b.content_group

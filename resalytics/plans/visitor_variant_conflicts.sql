-- Visitors exposed to more than one variant code of the experiment, in any shard.
WITH exposures AS (
    SELECT fullVisitorId, visitId, date, e.experimentVariant AS variant
    FROM (SELECT fullVisitorId, visitId, date, unnest(h.experiment) AS e
          FROM (SELECT fullVisitorId, visitId, date, unnest(hits) AS h FROM sessions))
    WHERE e.experimentId = 'Xq7LmR2dTzaW9pKe0vBnYc'
)
SELECT fullVisitorId, list_sort(list(DISTINCT variant) FILTER (WHERE variant IS NOT NULL)) AS variants,
       CAST(COUNT(DISTINCT (visitId, date)) AS BIGINT) AS n_sessions
FROM exposures GROUP BY 1
HAVING COUNT(DISTINCT variant) >= 2

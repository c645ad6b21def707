-- Current value of each field of each ticket from its change log.
WITH changes AS (
    SELECT DISTINCT issues_id, date, updated_field, old_value, new_value FROM ticket_history
), valued AS (
    SELECT *, CASE WHEN new_value = '' THEN old_value ELSE new_value END AS value FROM changes
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY issues_id, updated_field ORDER BY date DESC, value DESC NULLS LAST) AS rn,
           COUNT(*) OVER (PARTITION BY issues_id, updated_field) AS n
    FROM valued
)
SELECT issues_id, updated_field, value, date AS last_changed_at, CAST(n AS BIGINT) AS n_changes
FROM ranked
WHERE rn = 1

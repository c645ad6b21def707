-- Ticket effective dates once the whole change log has streamed in: the same as over the full tables.
WITH exact AS (
    SELECT issues_id, value FROM (
        SELECT issues_id,
               CASE WHEN new_value = '' THEN old_value ELSE new_value END AS value,
               row_number() OVER (
                   PARTITION BY issues_id
                   ORDER BY date DESC, CASE WHEN new_value = '' THEN old_value ELSE new_value END DESC NULLS LAST
               ) AS rn
        FROM ticket_history
        WHERE updated_field = 'Exact date'
    ) WHERE rn = 1
), last_change AS (
    SELECT issues_id, MAX(date) AS last_at FROM ticket_history GROUP BY issues_id
)
SELECT
    t.issues_id,
    CASE
        WHEN e.value IS NOT NULL THEN
            CASE
                WHEN regexp_full_match(e.value, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(e.value, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(e.value, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                    THEN CAST(try_strptime(e.value, '%Y-%m-%dT%H:%M:%S') AS DATE)
            END
        ELSE CAST(CAST(l.last_at AT TIME ZONE 'UTC' AS DATE) - INTERVAL 3 DAY AS DATE)
    END AS effective_date,
    CASE WHEN e.value IS NOT NULL THEN 'exact' WHEN l.last_at IS NOT NULL THEN 'fallback' END AS source
FROM tickets t
LEFT JOIN exact e ON e.issues_id = t.issues_id
LEFT JOIN last_change l ON l.issues_id = t.issues_id

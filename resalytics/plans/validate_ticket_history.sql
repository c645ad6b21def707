-- History rows pointing at no ticket or holding an unreadable exact date.
WITH rows AS (
    SELECT DISTINCT issues_id, date, updated_field, old_value, new_value FROM ticket_history
), labelled AS (
    SELECT r.*,
        CASE
            WHEN r.issues_id NOT IN (SELECT issues_id FROM tickets) THEN 'orphan'
            WHEN r.updated_field = 'Exact date'
             AND (CASE WHEN r.new_value = '' THEN r.old_value ELSE r.new_value END) IS NOT NULL
             AND (CASE WHEN r.new_value = '' THEN r.old_value ELSE r.new_value END) <> ''
             AND NOT (
                 (regexp_full_match(CASE WHEN r.new_value = '' THEN r.old_value ELSE r.new_value END, '\d{4}-\d{2}-\d{2}')
                  AND try_strptime(CASE WHEN r.new_value = '' THEN r.old_value ELSE r.new_value END, '%Y-%m-%d') IS NOT NULL)
                 OR
                 (regexp_full_match(CASE WHEN r.new_value = '' THEN r.old_value ELSE r.new_value END, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                  AND try_strptime(CASE WHEN r.new_value = '' THEN r.old_value ELSE r.new_value END, '%Y-%m-%dT%H:%M:%S') IS NOT NULL)
             )
            THEN 'bad_exact_date'
        END AS problem
    FROM rows r
)
SELECT * FROM labelled WHERE problem IS NOT NULL

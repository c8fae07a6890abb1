WITH compared AS (
    SELECT
        record_id,
        CASE WHEN a.record_id IS NULL THEN 'added'
            WHEN b.record_id IS NULL THEN 'removed'
            ELSE 'changed'
        END AS change,
        concat_ws(
            ',',
            if(a.jira_ticket_id IS DISTINCT FROM b.jira_ticket_id, 'jira_ticket_id', NULL),
            if(a.date IS DISTINCT FROM b.date, 'date', NULL),
            if(a.completed IS DISTINCT FROM b.completed, 'completed', NULL),
            if(a.num_slack_messages IS DISTINCT FROM b.num_slack_messages,
                'num_slack_messages', NULL),
            if(a.num_hours IS DISTINCT FROM b.num_hours, 'num_hours', NULL),
            if(a.engineer IS DISTINCT FROM b.engineer, 'engineer', NULL),
            if(a.ticket_description IS DISTINCT FROM b.ticket_description,
                'ticket_description', NULL),
            if(a.filled_kpis IS DISTINCT FROM b.filled_kpis, 'kpis', NULL),
            if(a.entries IS DISTINCT FROM b.entries, 'lines_per_repo', NULL)
        ) AS fields
    FROM tickets a FULL JOIN current_tickets b USING (record_id)
)
SELECT record_id, change, if(change = 'changed', fields, NULL) AS changed_fields
FROM compared
WHERE change <> 'changed' OR fields <> ''

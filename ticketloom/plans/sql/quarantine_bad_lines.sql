SELECT
    line_id,
    file_name,
    concat_ws(
        ',',
        if(malformed, 'malformed', NULL),
        if(raw.jira_ticket_id IS NOT NULL AND jira_ticket_id IS NULL, 'jira_ticket_id', NULL),
        if(raw.date IS NOT NULL AND date IS NULL, 'date', NULL),
        if(raw.num_slack_messages IS NOT NULL AND num_slack_messages IS NULL,
            'num_slack_messages', NULL),
        if(raw.num_hours IS NOT NULL AND num_hours IS NULL, 'num_hours', NULL)
    ) AS reasons,
    payload
FROM json_tickets
WHERE reasons <> ''

WITH counts(column_name, target_type, present, converted) AS (
    SELECT 'jira_ticket_id', 'int', count(raw.jira_ticket_id), count(jira_ticket_id) FROM tickets
    UNION ALL SELECT 'date', 'date', count(raw.date), count(date) FROM tickets
    UNION ALL SELECT 'completed', 'boolean', count(raw.completed), count(completed) FROM tickets
    UNION ALL SELECT 'num_slack_messages', 'int', count(raw.num_slack_messages),
        count(num_slack_messages) FROM tickets
    UNION ALL SELECT 'num_hours', 'float', count(raw.num_hours), count(num_hours) FROM tickets
    UNION ALL SELECT 'engineer', 'string', count(raw.engineer), count(engineer) FROM tickets
    UNION ALL SELECT 'ticket_description', 'string', count(ticket_description),
        count(ticket_description) FROM tickets
)
SELECT column_name, target_type, (SELECT count(*) FROM raw_tickets) - present AS null_inputs,
    present - converted AS failed, converted
FROM counts

SELECT column_name, raw_value, count(*) AS records
FROM raw_tickets
UNPIVOT INCLUDE NULLS (
    raw_value FOR column_name
    IN (jira_ticket_id, date, completed, num_slack_messages, num_hours, engineer)
)
GROUP BY 1, 2

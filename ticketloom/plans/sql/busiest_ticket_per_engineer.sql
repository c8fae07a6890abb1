SELECT record_id, engineer, jira_ticket_id, date, num_slack_messages
FROM tickets
WHERE engineer IS NOT NULL
QUALIFY num_slack_messages = max(num_slack_messages) OVER (PARTITION BY engineer)

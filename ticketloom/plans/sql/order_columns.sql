SELECT record_id, jira_ticket_id, date, completed, num_slack_messages, num_hours, engineer,
    ticket_description
FROM tickets

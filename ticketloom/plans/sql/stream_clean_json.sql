SELECT line_id, jira_ticket_id, date, completed, num_slack_messages, num_hours, engineer,
    ticket_description, kpis, lines_per_repo
FROM json_tickets
WHERE NOT malformed

SELECT (row_number() OVER (ORDER BY date DESC NULLS LAST, record_id))::INTEGER AS position,
    record_id, jira_ticket_id, date, completed, num_slack_messages, num_hours, engineer,
    ticket_description, kpis, lines_per_repo
FROM tickets
QUALIFY position <= 20

SELECT min(record_id) AS record_id, jira_ticket_id, engineer, count(*) AS copies
FROM tickets
GROUP BY jira_ticket_id, date, completed, num_slack_messages, num_hours, engineer,
    ticket_description, filled_kpis, entries

SELECT record_id, engineer, jira_ticket_id, date, num_hours
FROM tickets
WHERE engineer IS NOT NULL AND NOT signed_hours < 0

SELECT record_id, jira_ticket_id FROM tickets WHERE completed

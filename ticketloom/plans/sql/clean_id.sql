SELECT record_id, raw.jira_ticket_id AS raw_value, jira_ticket_id FROM tickets

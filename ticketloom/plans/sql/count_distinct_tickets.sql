SELECT count(*) AS tickets FROM (SELECT DISTINCT jira_ticket_id FROM tickets)

SELECT record_id, jira_ticket_id, date, completed, engineer, kpis, entry.repo, entry.lines
FROM (SELECT *, unnest(entries) AS entry FROM tickets)

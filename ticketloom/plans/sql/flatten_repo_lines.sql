SELECT line_id, position::INTEGER AS position, jira_ticket_id, completed, entry.repo, entry.lines
FROM (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
    FROM json_tickets
)

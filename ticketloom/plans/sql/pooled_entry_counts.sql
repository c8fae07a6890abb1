SELECT e.jira_ticket_id, repo, lines, count(*) AS repeats, ticket_records
FROM entries e
JOIN (SELECT jira_ticket_id, count(*) AS ticket_records FROM tickets GROUP BY 1) t
    ON e.jira_ticket_id IS NOT DISTINCT FROM t.jira_ticket_id
GROUP BY ALL

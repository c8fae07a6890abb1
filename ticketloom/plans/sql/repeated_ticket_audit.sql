SELECT
    jira_ticket_id,
    count(*) AS records,
    count(DISTINCT raw.jira_ticket_id) AS id_spellings,
    count(DISTINCT engineer) AS engineers,
    count(DISTINCT ticket_description) AS descriptions,
    count(DISTINCT completed) = 2 AS mixed_completion
FROM tickets
WHERE jira_ticket_id IS NOT NULL
GROUP BY 1
HAVING count(*) > 1

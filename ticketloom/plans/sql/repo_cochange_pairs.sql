WITH touches AS (
    SELECT *, count(*) OVER (PARTITION BY repo) AS of_repo
    FROM (SELECT DISTINCT jira_ticket_id, repo FROM entries WHERE jira_ticket_id IS NOT NULL)
)
SELECT a.repo AS repo_a, b.repo AS repo_b, count(*) AS tickets,
    count(*) / (max(a.of_repo) + max(b.of_repo) - count(*)) AS overlap
FROM touches a JOIN touches b ON a.jira_ticket_id = b.jira_ticket_id AND a.repo < b.repo
GROUP BY 1, 2

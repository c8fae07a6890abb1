SELECT month, count(*) AS tickets, avg(hours) AS mean_hours
FROM (
    SELECT strftime(date, '%Y-%m') AS month, sum(finite_hours) AS hours
    FROM tickets
    WHERE date IS NOT NULL AND finite_hours IS NOT NULL
    GROUP BY 1, jira_ticket_id
)
GROUP BY 1

SELECT avg(hours) AS mean_hours
FROM (
    SELECT sum(num_hours) AS hours
    FROM tickets
    WHERE date BETWEEN DATE '2023-06-01' AND DATE '2023-06-30'
    GROUP BY jira_ticket_id
)

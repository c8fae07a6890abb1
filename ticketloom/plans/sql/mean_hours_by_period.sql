SELECT period_id, period_name, count(hours) AS tickets, avg(hours) AS mean_hours
FROM (
    SELECT period_id, period_name, sum(finite_hours) AS hours
    FROM report_periods
    LEFT JOIN tickets ON date BETWEEN start_date AND end_date AND engineer IS NOT NULL
    GROUP BY 1, 2, jira_ticket_id
)
GROUP BY 1, 2

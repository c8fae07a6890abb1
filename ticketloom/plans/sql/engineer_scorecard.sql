SELECT
    engineer,
    count(*) AS records,
    count(DISTINCT jira_ticket_id) AS tickets,
    avg(completed::INTEGER) AS completion_rate,
    sum(finite_hours) AS hours,
    sum(num_slack_messages)::BIGINT AS messages,
    sum(total_lines)::BIGINT AS lines,
    sum(list_sum([k.new_revenue FOR k IN kpis])) AS revenue
FROM tickets
WHERE engineer IS NOT NULL
GROUP BY 1

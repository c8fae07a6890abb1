SELECT
    coalesce(strftime(date, '%Y-%m'), 'unknown') AS month,
    count(*) AS records,
    count(DISTINCT jira_ticket_id) AS tickets,
    coalesce(sum(len(kpis)), 0)::BIGINT AS kpi_elements,
    coalesce(sum(total_lines), 0)::BIGINT AS lines
FROM tickets
GROUP BY 1

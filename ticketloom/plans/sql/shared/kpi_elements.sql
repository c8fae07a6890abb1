SELECT record_id, position::INTEGER AS position, jira_ticket_id, date, engineer,
    kpi.initiative, kpi.new_revenue
FROM (SELECT *, unnest(kpis) AS kpi, generate_subscripts(kpis, 1) AS position FROM tickets)

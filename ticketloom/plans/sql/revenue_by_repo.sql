WITH shares AS (
    SELECT coalesce(jira_ticket_id::VARCHAR, 'record ' || record_id) AS ticket, repo,
        lines / sum(lines) OVER (PARTITION BY ticket) AS share
    FROM entries
), revenues AS (
    SELECT coalesce(jira_ticket_id::VARCHAR, 'record ' || record_id) AS ticket, *
    FROM kpi_elements
    WHERE isfinite(new_revenue)
)
SELECT repo, initiative, sum(new_revenue * coalesce(share, 1)) AS revenue
FROM revenues LEFT JOIN shares USING (ticket)
GROUP BY 1, 2

WITH lines AS (
    SELECT completed, entry.repo, entry.lines
    FROM (SELECT completed, unnest(entries) AS entry FROM json_tickets)
)
SELECT 'distinct_tickets' AS question, NULL::VARCHAR AS subject, NULL::VARCHAR AS initiative,
    count(*) AS quantity, NULL::DOUBLE AS amount
FROM (SELECT DISTINCT jira_ticket_id FROM json_tickets)
UNION ALL
SELECT 'longest_description', ticket_description, NULL, length(ticket_description), NULL
FROM json_tickets
WHERE length(ticket_description) = (SELECT max(length(ticket_description)) FROM json_tickets)
UNION ALL
SELECT 'top_repo', repo, NULL, total, NULL
FROM (SELECT repo, sum(lines)::BIGINT AS total FROM lines GROUP BY 1)
QUALIFY total = max(total) OVER ()
UNION ALL
SELECT 'max_messages', engineer, NULL, max(num_slack_messages), NULL
FROM json_tickets
WHERE engineer IS NOT NULL
GROUP BY engineer
UNION ALL
SELECT 'mean_hours', NULL, NULL, NULL, avg(hours)
FROM (
    SELECT sum(num_hours) AS hours
    FROM json_tickets
    WHERE date BETWEEN DATE '2023-06-01' AND DATE '2023-06-30'
    GROUP BY jira_ticket_id
)
UNION ALL
SELECT 'completed_lines', NULL, NULL, sum(lines)::BIGINT, NULL
FROM lines
WHERE completed AND repo = 'A'
UNION ALL
SELECT 'revenue', engineer, kpi.initiative, NULL, sum(kpi.new_revenue)
FROM (SELECT engineer, unnest(kpis) AS kpi FROM json_tickets WHERE engineer IS NOT NULL)
GROUP BY engineer, kpi.initiative

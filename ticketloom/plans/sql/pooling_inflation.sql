WITH sizes AS (
    SELECT jira_ticket_id, count(*) AS all_rows, count(*) FILTER (completed) AS done_rows
    FROM tickets
    GROUP BY 1
)
SELECT
    repo,
    sum(lines)::BIGINT AS own_lines,
    coalesce(sum(lines) FILTER (completed), 0)::BIGINT AS own_completed_lines,
    sum(lines * coalesce(all_rows, 1))::BIGINT AS pooled_lines,
    sum(lines * coalesce(done_rows, 0))::BIGINT AS pooled_completed_lines
FROM entries LEFT JOIN sizes USING (jira_ticket_id)
GROUP BY 1

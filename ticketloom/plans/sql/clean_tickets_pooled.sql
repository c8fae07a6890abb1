WITH pools AS (
    SELECT
        jira_ticket_id,
        [MAP {e.repo: e.lines} FOR e IN list_sort(flatten(list(entries)))] AS lines_per_repo
    FROM tickets
    WHERE entries IS NOT NULL
    GROUP BY 1
)
SELECT jira_ticket_id, date, completed, num_slack_messages, num_hours, engineer,
    ticket_description, kpis, pools.lines_per_repo
FROM tickets LEFT JOIN pools USING (jira_ticket_id)
UNION ALL BY NAME
SELECT * FROM pools WHERE jira_ticket_id IS NULL

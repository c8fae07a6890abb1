WITH pools AS (
    SELECT
        jira_ticket_id,
        [MAP {e.repo: e.lines} FOR e IN list_sort(flatten(list(entries)))] AS lines_per_repo
    FROM tickets
    WHERE entries IS NOT NULL
    GROUP BY 1
)
SELECT record_id, jira_ticket_id, pools.lines_per_repo
FROM tickets FULL JOIN pools USING (jira_ticket_id)

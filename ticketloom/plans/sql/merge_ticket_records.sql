WITH summaries AS (
    SELECT
        jira_ticket_id,
        count(*) AS records,
        list_sort(list_distinct(list(engineer))) AS engineers,
        min(date) AS first_date,
        max(date) AS last_date,
        bool_and(completed) AS completed,
        sum(finite_hours) AS total_hours
    FROM tickets
    WHERE jira_ticket_id IS NOT NULL
    GROUP BY 1
), totals AS (
    SELECT jira_ticket_id, map_from_entries(list((repo, lines) ORDER BY repo)) AS by_repo
    FROM (SELECT jira_ticket_id, repo, sum(lines)::BIGINT AS lines FROM entries GROUP BY 1, 2)
    GROUP BY 1
)
SELECT summaries.*, coalesce(by_repo, MAP {}) AS lines_by_repo
FROM summaries LEFT JOIN totals USING (jira_ticket_id)

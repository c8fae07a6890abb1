SELECT *, 4 * (malformed + unreadable) > records AS alert
FROM (
    SELECT
        file_name,
        count(*) AS records,
        count(*) FILTER (malformed) AS malformed,
        count(*) FILTER (
            raw.jira_ticket_id IS NOT NULL AND jira_ticket_id IS NULL
            OR raw.date IS NOT NULL AND date IS NULL
            OR raw.num_slack_messages IS NOT NULL AND num_slack_messages IS NULL
            OR raw.num_hours IS NOT NULL AND num_hours IS NULL
        ) AS unreadable
    FROM json_tickets
    GROUP BY 1
)

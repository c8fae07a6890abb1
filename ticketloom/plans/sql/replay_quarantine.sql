WITH judged AS (
    SELECT *, nullif(concat_ws(
        ',',
        if(malformed, 'malformed', NULL),
        if(raw.jira_ticket_id IS NOT NULL AND jira_ticket_id IS NULL, 'jira_ticket_id', NULL),
        if(raw.date IS NOT NULL AND date IS NULL, 'date', NULL),
        if(raw.num_slack_messages IS NOT NULL AND num_slack_messages IS NULL,
            'num_slack_messages', NULL),
        if(raw.num_hours IS NOT NULL AND num_hours IS NULL, 'num_hours', NULL)
    ), '') AS reasons
    FROM (
        SELECT *, false AS repaired FROM json_tickets
        UNION ALL BY NAME
        SELECT *, true AS repaired FROM repaired_tickets
    )
)
SELECT line_id,
    CASE WHEN reasons IS NOT NULL THEN 'held' WHEN repaired THEN 'released' ELSE 'accepted' END
        AS status,
    reasons,
    if(reasons IS NULL, jira_ticket_id, NULL) AS jira_ticket_id,
    if(reasons IS NULL, date, NULL) AS date,
    if(reasons IS NULL, num_slack_messages, NULL) AS num_slack_messages,
    if(reasons IS NULL, num_hours, NULL) AS num_hours
FROM judged
WHERE repaired OR reasons IS NULL
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY repaired) = 1

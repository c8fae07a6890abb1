SELECT column_name, raw_value, clean_value, count(*) AS records
FROM (
    SELECT
        unnest(['jira_ticket_id', 'date', 'completed', 'num_slack_messages', 'engineer'])
            AS column_name,
        unnest([raw.jira_ticket_id, raw.date, raw.completed, raw.num_slack_messages, raw.engineer])
            AS raw_value,
        unnest([
            jira_ticket_id::VARCHAR, date::VARCHAR, completed::VARCHAR,
            num_slack_messages::VARCHAR, engineer
        ]) AS clean_value
    FROM tickets
)
WHERE raw_value IS DISTINCT FROM clean_value
GROUP BY 1, 2, 3

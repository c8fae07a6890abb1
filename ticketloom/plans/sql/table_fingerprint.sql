SELECT
    count(*) AS row_count,
    coalesce(sum(('0x' || md5(text)[:15])::BIGINT), 0)::DECIMAL(38, 0) AS fingerprint
FROM (
    SELECT array_to_string([
        coalesce(length(v) || ':' || v, '~')
        FOR v IN [
            jira_ticket_id::VARCHAR, date::VARCHAR, completed::VARCHAR,
            num_slack_messages::VARCHAR, engineer
        ]
    ], '') AS text
    FROM tickets
)

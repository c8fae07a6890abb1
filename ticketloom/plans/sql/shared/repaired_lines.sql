SELECT
    line_id, malformed,
    regexp_replace(trimmed[1], '^TKT-', '') AS jira_ticket_id,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(trimmed[2],
        '^(\d\d)/(\d\d)/(\d{4})$', '\3-\1-\2'),
        '^(\d{4})/(\d\d)/(\d\d)$', '\1-\2-\3'),
        '^(\d\d)\.(\d\d)\.(\d{4})$', '\3-\2-\1'),
        '^(\d{4})(\d\d)(\d\d)$', '\1-\2-\3'
    ) AS date,
    regexp_replace(trimmed[3], '(h|hours)$', '') AS num_hours,
    completed, num_slack_messages, engineer, kpis, lines_per_repo
FROM (
    SELECT *, list_transform(
        [jira_ticket_id, date, num_hours],
        lambda text: regexp_replace(text, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')
    ) AS trimmed
    FROM json_lines
)

SELECT
    column_name,
    regexp_replace(regexp_replace(raw_value, '[0-9]', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS shape,
    count(*) AS records,
    count(DISTINCT raw_value) AS spellings,
    min(raw_value) AS example
FROM raw_tickets
UNPIVOT (raw_value FOR column_name IN (jira_ticket_id, date, num_slack_messages, num_hours))
GROUP BY 1, 2

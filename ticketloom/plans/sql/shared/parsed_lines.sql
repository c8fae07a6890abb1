SELECT
    line_id, file_name, landed_at, payload,
    doc IS NULL AS malformed,
    doc ->> 'jira_ticket_id' AS jira_ticket_id,
    doc ->> 'date' AS date,
    doc ->> 'completed' AS completed,
    doc ->> 'num_slack_messages' AS num_slack_messages,
    doc ->> 'num_hours' AS num_hours,
    doc ->> 'engineer' AS engineer,
    doc ->> 'ticket_description' AS ticket_description,
    from_json(doc -> 'KPIs', '[{"initiative": "VARCHAR", "new_revenue": "DOUBLE"}]') AS kpis,
    list_transform(
        from_json(doc -> 'lines_per_repo', '["MAP(VARCHAR, VARCHAR)"]'),
        lambda e: map_from_entries([
            {key: p.key, value: TRY_CAST(p.value AS BIGINT)}
            FOR p IN map_entries(e)
            IF regexp_full_match(p.value, '-?\d+') AND TRY_CAST(p.value AS BIGINT) IS NOT NULL
        ])
    ) AS lines_per_repo
FROM (
    SELECT
        *,
        -- Quoting the numbers keeps their spelling.
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
            THEN regexp_replace(payload, '([^\\]"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g')
        END AS doc
    FROM ticket_json
    WHERE NOT regexp_full_match(payload, '[ \t]*')
)

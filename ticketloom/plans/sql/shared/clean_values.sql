SELECT
    * EXCLUDE (trimmed) REPLACE (
        CASE WHEN regexp_full_match(trimmed[1], '[+-]?(\d+\.?\d*|\.\d+)')
            THEN TRY_CAST(regexp_replace(trimmed[1], '(\d*)\.\d*', '0\1') AS INTEGER)
        END AS jira_ticket_id,
        CASE WHEN regexp_full_match(trimmed[2], '(?s)\d{4}(-\d\d?(-\d\d?([ T].*)?)?)?')
                AND NOT starts_with(trimmed[2], '0000')
            THEN TRY_CAST(regexp_extract(trimmed[2] || '-1-1', '^\d+-\d+-\d+') AS DATE)
        END AS date,
        regexp_full_match(
            completed, '([yY][eE][sS]|[tT][rR][uU][eE])(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?'
        ) AS completed,
        CASE WHEN regexp_full_match(trimmed[3], '[+-]?(\d+\.?\d*|\.\d+)')
            THEN TRY_CAST(regexp_replace(trimmed[3], '(\d*)\.\d*', '0\1') AS INTEGER)
        END AS num_slack_messages,
        abs(signed_hours) AS num_hours,
        array_to_string(
            list_transform(string_split(lower(engineer), ' '), lambda w: upper(w[1]) || w[2:]), ' '
        ) AS engineer,
        list_transform(entries, lambda s: MAP {s.repo: s.lines}) AS lines_per_repo
    ),
    CASE WHEN isfinite(signed_hours) THEN abs(signed_hours)::DOUBLE END AS finite_hours,
    list_sum(list_transform(entries, lambda s: s.lines))::BIGINT AS total_lines,
    list_transform(
        kpis, lambda k: {initiative: k.initiative, new_revenue: k.new_revenue}
    ) AS filled_kpis
FROM (
    SELECT
        *,
        {
            jira_ticket_id: jira_ticket_id, date: date, completed: completed,
            num_slack_messages: num_slack_messages, num_hours: num_hours, engineer: engineer
        } AS raw,
        CASE
            WHEN regexp_full_match(trimmed[4], '(?i)nan') THEN 'nan'::FLOAT
            WHEN regexp_full_match(trimmed[4], '(?i)\+?inf(inity)?') THEN 'inf'::FLOAT
            WHEN regexp_full_match(trimmed[4], '(?i)-inf(inity)?') THEN '-inf'::FLOAT
            WHEN regexp_full_match(trimmed[4], '(?i)[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?[fd]?')
                THEN coalesce(
                    TRY_CAST(rtrim(trimmed[4], 'fFdD') AS FLOAT),
                    if(starts_with(trimmed[4], '-'), '-inf', 'inf')::FLOAT
                )
        END AS signed_hours,
        CASE WHEN len(slots) > 0 THEN list_filter(
            list_transform(slots, lambda e: list_min(list_filter(e, lambda s: s.lines > 0))),
            lambda s: s IS NOT NULL
        ) END AS entries
    FROM (
        SELECT
            *,
            list_transform(
                [jira_ticket_id, date, num_slack_messages, num_hours],
                lambda text: regexp_replace(text, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')
            ) AS trimmed,
            list_transform(
                lines_per_repo, lambda e: list_filter(${slots}, lambda s: s.lines IS NOT NULL)
            ) AS slots
        FROM ${source}
    )
)

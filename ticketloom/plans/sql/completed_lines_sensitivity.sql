WITH counts AS (
    SELECT completed, raw, unnest(element) AS slot,
        list_min([s.repo FOR s IN element IF s.lines > 0]) AS first_repo
    FROM (SELECT completed, raw, unnest(slots) AS element FROM tickets)
), by_flag AS (
    SELECT *, unnest(['strict', 'wide']) AS flag_policy FROM counts
), by_both AS (
    SELECT *, unnest(['first_positive', 'all_positive', 'signed', 'absolute']) AS count_policy
    FROM by_flag
)
SELECT
    slot.repo,
    flag_policy,
    count_policy,
    (sum(CASE count_policy
        WHEN 'first_positive' THEN if(slot.repo = first_repo, slot.lines, NULL)
        WHEN 'all_positive' THEN if(slot.lines > 0, slot.lines, NULL)
        WHEN 'signed' THEN slot.lines
        ELSE abs(slot.lines)
    END) FILTER (
        completed OR flag_policy = 'wide' AND regexp_full_match(
            raw.completed, '[\x00-\x20]*([yY]([eE][sS])?|[tT]([rR][uU][eE])?|1)[\x00-\x20]*'
        )
    ))::BIGINT AS total
FROM by_both
GROUP BY 1, 2, 3

SELECT *, lines = max(lines) OVER () AS is_top
FROM (
    SELECT
        entry.repo,
        sum(entry.lines)::BIGINT AS lines,
        (sum(entry.lines) FILTER (completed))::BIGINT AS completed_lines
    FROM (SELECT completed, unnest(entries) AS entry FROM json_tickets)
    GROUP BY 1
)

WITH earlier AS (
    SELECT repo, sum(lines) AS lines FROM entries GROUP BY 1
), later AS (
    SELECT entry.repo, sum(entry.lines) AS lines, sum(entry.lines) FILTER (completed) AS done
    FROM (SELECT completed, unnest(entries) AS entry FROM current_tickets)
    GROUP BY 1
)
SELECT repo, coalesce(earlier.lines, 0)::BIGINT AS lines_before,
    coalesce(later.lines, 0)::BIGINT AS lines_after,
    coalesce(done, 0)::BIGINT AS completed_lines_after
FROM earlier FULL JOIN later USING (repo)

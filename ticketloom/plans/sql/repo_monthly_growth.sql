WITH months AS (
    SELECT repo, date_trunc('month', date) AS first_day, sum(lines)::BIGINT AS lines,
        coalesce(sum(lines) FILTER (completed), 0)::BIGINT AS completed_lines
    FROM entries
    WHERE date IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    m.repo,
    strftime(m.first_day, '%Y-%m') AS month,
    m.lines,
    m.completed_lines,
    (sum(m.lines) OVER (PARTITION BY m.repo ORDER BY m.first_day))::BIGINT AS running_lines,
    m.lines - coalesce(p.lines, 0) AS change,
    (rank() OVER (PARTITION BY m.first_day ORDER BY m.lines DESC))::INTEGER AS month_rank
FROM months m
LEFT JOIN months p ON p.repo = m.repo AND p.first_day + INTERVAL 1 MONTH = m.first_day

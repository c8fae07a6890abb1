WITH ranked AS (
    SELECT *, row_number() OVER by_lines AS place, sum(lines) OVER by_lines AS so_far,
        sum(lines) OVER (PARTITION BY repo) AS assigned
    FROM (
        SELECT repo, engineer, sum(lines)::BIGINT AS lines
        FROM entries
        WHERE engineer IS NOT NULL
        GROUP BY 1, 2
    )
    WINDOW by_lines AS (PARTITION BY repo ORDER BY lines DESC, engineer)
)
SELECT
    repo,
    total AS lines,
    coalesce(max(assigned), 0)::BIGINT AS assigned_lines,
    count(engineer) AS engineers,
    min(engineer) FILTER (place = 1) AS top_engineer,
    max(ranked.lines) AS top_lines,
    coalesce(min(place) FILTER (2 * so_far > assigned), 0) AS majority_engineers
FROM (SELECT repo, sum(lines)::BIGINT AS total FROM entries GROUP BY 1)
LEFT JOIN ranked USING (repo)
GROUP BY 1, 2

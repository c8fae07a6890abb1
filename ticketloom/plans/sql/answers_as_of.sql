WITH months AS (
    SELECT DISTINCT strftime(received_at, '%Y-%m') AS month FROM updates
), versions AS (
    SELECT *, false AS is_deleted FROM tickets UNION ALL BY NAME SELECT * FROM updates
), states AS (
    SELECT * FROM months JOIN versions ON coalesce(strftime(received_at, '%Y-%m'), '') <= month
    QUALIFY NOT is_deleted AND row_number() OVER (
        PARTITION BY month, record_id ORDER BY updated_at DESC NULLS LAST, update_id DESC
    ) = 1
), per_ticket AS (
    SELECT month, count(*) AS records,
        sum(num_hours::DOUBLE) FILTER (date BETWEEN '2023-06-01' AND '2023-06-30') AS hours
    FROM states GROUP BY month, jira_ticket_id
), per_repo AS (
    SELECT month, entry.repo, sum(entry.lines) FILTER (completed) AS done,
        rank() OVER (PARTITION BY month ORDER BY sum(entry.lines) DESC) AS place
    FROM (SELECT *, unnest(entries) AS entry FROM states) GROUP BY month, entry.repo
)
SELECT month, coalesce(records, 0)::BIGINT AS records, coalesce(ticket_count, 0) AS tickets,
    coalesce(leaders, []) AS top_repos, done::BIGINT AS completed_lines, mean_hours
FROM months
LEFT JOIN (
    SELECT month, sum(records) AS records, count(*) AS ticket_count, avg(hours) AS mean_hours
    FROM per_ticket GROUP BY month
) USING (month)
LEFT JOIN (
    SELECT month, list(repo ORDER BY repo) FILTER (place = 1) AS leaders,
        sum(done) FILTER (repo = 'A') AS done
    FROM per_repo GROUP BY month
) USING (month)

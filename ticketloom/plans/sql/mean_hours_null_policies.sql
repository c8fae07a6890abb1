WITH policies(keep_null_dates, keep_null_engineers) AS (
    VALUES (false, false), (false, true), (true, false), (true, true)
)
SELECT keep_null_dates, keep_null_engineers, count(hours) AS tickets, avg(hours) AS mean_hours
FROM (
    SELECT keep_null_dates, keep_null_engineers, sum(num_hours) AS hours
    FROM policies
    LEFT JOIN tickets
        ON coalesce(date BETWEEN DATE '2023-06-01' AND DATE '2023-06-30', keep_null_dates)
        AND (keep_null_engineers OR engineer IS NOT NULL)
    GROUP BY 1, 2, jira_ticket_id
)
GROUP BY 1, 2

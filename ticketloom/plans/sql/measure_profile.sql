WITH numbers(measure, x) AS (
    SELECT 'num_slack_messages', num_slack_messages::DOUBLE FROM tickets
    UNION ALL SELECT 'num_hours', num_hours::DOUBLE FROM tickets
    UNION ALL SELECT 'description_length', length(ticket_description) FROM tickets
    UNION ALL SELECT 'new_revenue', new_revenue FROM kpi_elements
    UNION ALL SELECT 'lines', lines FROM entries
)
SELECT measure, count(x) AS n, count(*) FILTER (x < 0) AS negatives, min(x) AS minimum,
    max(x) AS maximum, avg(x) AS mean, median(x) AS median, stddev_samp(x) AS stddev
FROM unnest(['num_slack_messages', 'num_hours', 'description_length', 'new_revenue', 'lines'])
    AS measures(measure)
LEFT JOIN (SELECT * FROM numbers WHERE isfinite(x)) USING (measure)
GROUP BY 1

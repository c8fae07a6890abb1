SELECT
    coalesce(len(positives), 0)::INTEGER AS positive_fields,
    count(*) AS elements,
    coalesce(sum(list_sum(positives[2:])), 0)::BIGINT AS lost_lines
FROM (
    SELECT [s.lines FOR s IN element IF s.lines > 0] AS positives
    FROM (SELECT unnest(slots) AS element FROM tickets)
)
GROUP BY 1

WITH complete AS (
    SELECT record_id, length(ticket_description)::DOUBLE AS description_length,
        finite_hours AS hours, total_lines::DOUBLE AS lines, num_slack_messages::DOUBLE AS messages
    FROM tickets
    WHERE description_length + hours + lines + messages IS NOT NULL
), ranks AS (
    SELECT record_id, measure,
        rank() OVER (PARTITION BY measure ORDER BY x)
            + (count(*) OVER (PARTITION BY measure, x) - 1) / 2 AS mean_rank
    FROM complete UNPIVOT (x FOR measure IN (description_length, hours, lines, messages))
), measures(name) AS (
    VALUES ('description_length'), ('hours'), ('lines'), ('messages')
)
SELECT m.name AS measure_a, n.name AS measure_b, count(a.record_id) AS records,
    nullif(corr(a.mean_rank, b.mean_rank), 'nan'::DOUBLE) AS correlation
FROM measures m
JOIN measures n ON m.name < n.name
LEFT JOIN ranks a ON a.measure = m.name
LEFT JOIN ranks b ON b.measure = n.name AND b.record_id = a.record_id
GROUP BY 1, 2

SELECT
    file_name,
    if(first_landed < TIMESTAMP '2023-10-01', 1, 2) AS loaded_in_run,
    count(*) AS records,
    count(*) FILTER (malformed) AS malformed,
    coalesce(sum(total_lines), 0)::BIGINT AS lines
FROM json_tickets
JOIN (SELECT file_name, min(landed_at) AS first_landed FROM ticket_json GROUP BY 1)
    USING (file_name)
GROUP BY 1, 2

SELECT engineer, count(*) AS open_records, sum(finite_hours) AS open_hours
FROM current_tickets
WHERE NOT completed
GROUP BY 1

SELECT updated_at::DATE AS day, count(*) AS updates, count(*) FILTER (is_deleted) AS removals,
    count(*) FILTER (received_at > updated_at + INTERVAL 24 HOUR) AS late_updates
FROM (SELECT DISTINCT update_id, updated_at, received_at, is_deleted FROM ticket_updates)
GROUP BY 1

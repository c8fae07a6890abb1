SELECT update_id, record_id, engineer, lag(updated_at) OVER in_order AS previous_at,
    updated_at AS reopened_at
FROM (
    SELECT DISTINCT update_id, record_id, engineer, updated_at, completed
    FROM updates
    WHERE NOT is_deleted AND completed IS NOT NULL
)
WINDOW in_order AS (PARTITION BY record_id ORDER BY updated_at, update_id)
QUALIFY NOT completed AND lag(completed) OVER in_order

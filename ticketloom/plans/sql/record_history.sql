WITH states AS (
    SELECT record_id, updated_at, update_id, is_deleted, completed, engineer FROM updates
    UNION
    SELECT record_id, NULL, NULL, false, completed, engineer
    FROM tickets
    WHERE record_id IN (SELECT record_id FROM updates)
), starts AS (
    SELECT *, {deleted: is_deleted, completed: completed, engineer: engineer} AS state
    FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY record_id ORDER BY updated_at NULLS FIRST, update_id)
)
SELECT record_id, (row_number() OVER in_order)::INTEGER AS version, updated_at AS valid_from,
    lead(updated_at) OVER in_order AS valid_to, is_deleted, completed, engineer
FROM starts
WINDOW in_order AS (PARTITION BY record_id ORDER BY updated_at NULLS FIRST, update_id)

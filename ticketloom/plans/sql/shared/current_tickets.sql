SELECT * FROM tickets WHERE record_id NOT IN (SELECT record_id FROM updates)
UNION ALL BY NAME
SELECT * FROM updates
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC, update_id DESC) = 1
    AND NOT is_deleted

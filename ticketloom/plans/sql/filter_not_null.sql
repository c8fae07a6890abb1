SELECT record_id, engineer FROM tickets WHERE engineer IS NOT NULL

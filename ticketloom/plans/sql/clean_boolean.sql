SELECT record_id, raw.completed AS raw_value, completed FROM tickets

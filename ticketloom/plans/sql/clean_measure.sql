SELECT record_id, raw.num_hours AS raw_value, num_hours FROM tickets

SELECT record_id, raw.date AS raw_value, date FROM tickets

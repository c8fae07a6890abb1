SELECT record_id, raw.engineer AS raw_value, engineer FROM tickets

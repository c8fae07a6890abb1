SELECT record_id, signed_hours AS num_hours FROM tickets WHERE NOT signed_hours < 0

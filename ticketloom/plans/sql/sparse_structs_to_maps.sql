SELECT record_id, lines_per_repo FROM tickets

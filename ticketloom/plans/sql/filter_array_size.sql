SELECT record_id, kpis FROM raw_tickets WHERE len(kpis) = 1

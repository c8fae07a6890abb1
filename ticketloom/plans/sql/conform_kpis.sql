SELECT record_id, kpis::STRUCT(initiative VARCHAR, new_revenue FLOAT)[] AS kpis FROM raw_tickets

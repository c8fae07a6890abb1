SELECT record_id, date FROM tickets WHERE date BETWEEN DATE '2023-06-01' AND DATE '2023-06-30'

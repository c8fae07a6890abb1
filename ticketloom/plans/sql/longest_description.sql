SELECT ticket_description
FROM raw_tickets
WHERE length(ticket_description) = (SELECT max(length(ticket_description)) FROM raw_tickets)

SELECT record_id, position::INTEGER AS position, if(entry.repo = 'A', entry.lines, NULL) AS lines
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position FROM tickets)

SELECT sum(lines)::BIGINT AS total FROM entries WHERE completed AND repo = 'A'

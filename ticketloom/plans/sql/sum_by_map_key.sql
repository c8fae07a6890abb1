SELECT repo, sum(lines)::BIGINT AS lines FROM entries GROUP BY 1

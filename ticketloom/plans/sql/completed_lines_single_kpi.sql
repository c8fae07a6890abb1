SELECT repo, sum(lines)::BIGINT AS total FROM entries WHERE completed AND len(kpis) = 1 GROUP BY 1

SELECT
    engineer,
    coalesce(sum(lines) FILTER (repo = 'A'), 0)::BIGINT AS lines_a,
    coalesce(sum(lines) FILTER (repo = 'B'), 0)::BIGINT AS lines_b,
    coalesce(sum(lines) FILTER (repo = 'C'), 0)::BIGINT AS lines_c,
    coalesce(sum(lines) FILTER (repo = 'D'), 0)::BIGINT AS lines_d,
    coalesce(sum(lines) FILTER (repo = 'E'), 0)::BIGINT AS lines_e,
    coalesce(sum(lines) FILTER (repo = 'F'), 0)::BIGINT AS lines_f,
    coalesce(sum(lines) FILTER (repo = 'G'), 0)::BIGINT AS lines_g,
    coalesce(sum(lines) FILTER (repo = 'H'), 0)::BIGINT AS lines_h,
    coalesce(sum(lines) FILTER (repo = 'I'), 0)::BIGINT AS lines_i,
    coalesce(sum(lines) FILTER (repo = 'J'), 0)::BIGINT AS lines_j,
    coalesce(sum(lines) FILTER (repo = 'K'), 0)::BIGINT AS lines_k,
    coalesce(sum(lines) FILTER (repo = 'L'), 0)::BIGINT AS lines_l,
    coalesce(sum(lines) FILTER (repo = 'M'), 0)::BIGINT AS lines_m,
    coalesce(sum(lines) FILTER (repo = 'N'), 0)::BIGINT AS lines_n,
    coalesce(sum(lines) FILTER (repo = 'O'), 0)::BIGINT AS lines_o,
    coalesce(sum(lines) FILTER (repo = 'P'), 0)::BIGINT AS lines_p,
    coalesce(sum(lines) FILTER (repo = 'Q'), 0)::BIGINT AS lines_q,
    coalesce(sum(lines) FILTER (repo = 'R'), 0)::BIGINT AS lines_r,
    coalesce(sum(lines) FILTER (repo = 'S'), 0)::BIGINT AS lines_s,
    coalesce(sum(lines) FILTER (repo = 'T'), 0)::BIGINT AS lines_t,
    coalesce(sum(lines) FILTER (repo = 'U'), 0)::BIGINT AS lines_u,
    coalesce(sum(lines) FILTER (repo = 'V'), 0)::BIGINT AS lines_v,
    coalesce(sum(lines) FILTER (repo = 'W'), 0)::BIGINT AS lines_w,
    coalesce(sum(lines) FILTER (repo = 'X'), 0)::BIGINT AS lines_x,
    coalesce(sum(lines) FILTER (repo = 'Y'), 0)::BIGINT AS lines_y,
    coalesce(sum(lines) FILTER (repo = 'Z'), 0)::BIGINT AS lines_z
FROM (SELECT DISTINCT engineer FROM tickets WHERE engineer IS NOT NULL)
LEFT JOIN entries USING (engineer)
GROUP BY 1

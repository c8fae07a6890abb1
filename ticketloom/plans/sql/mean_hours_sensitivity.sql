WITH policies AS (
    SELECT negative_policy, unnest(['record', 'ticket']) AS grain
    FROM unnest(['flip', 'drop', 'keep']) AS names(negative_policy)
), june AS (
    SELECT * FROM tickets
    WHERE date BETWEEN DATE '2023-06-01' AND DATE '2023-06-30' AND finite_hours IS NOT NULL
)
SELECT negative_policy, grain, count(hours) AS units, avg(hours) AS mean_hours
FROM (
    SELECT negative_policy, grain,
        sum(if(negative_policy = 'flip', num_hours, signed_hours)) AS hours
    FROM policies LEFT JOIN june ON negative_policy <> 'drop' OR signed_hours >= 0
    GROUP BY 1, 2, if(grain = 'record', record_id, jira_ticket_id)
)
GROUP BY 1, 2

WITH messages AS (
    SELECT engineer, max(num_slack_messages) AS max_messages FROM tickets GROUP BY 1
), revenues AS (
    SELECT
        engineer,
        list({initiative: initiative, total_revenue: revenue} ORDER BY initiative DESC NULLS LAST)
            AS kpis
    FROM (SELECT engineer, initiative, sum(new_revenue) AS revenue FROM kpi_elements GROUP BY 1, 2)
    GROUP BY 1
)
SELECT row_number() OVER (ORDER BY m.engineer DESC NULLS LAST) AS position, m.*, r.kpis
FROM messages m LEFT JOIN revenues r ON m.engineer IS NOT DISTINCT FROM r.engineer

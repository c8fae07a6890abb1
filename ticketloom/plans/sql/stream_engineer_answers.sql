WITH messages AS (
    SELECT engineer, max(num_slack_messages) AS max_messages FROM tickets GROUP BY 1
), revenues AS (
    SELECT
        engineer,
        list({initiative: initiative, total_revenue: revenue} ORDER BY initiative NULLS FIRST)
            AS kpis
    FROM (SELECT engineer, initiative, sum(new_revenue) AS revenue FROM kpi_elements GROUP BY 1, 2)
    GROUP BY 1
)
SELECT * FROM messages LEFT JOIN revenues USING (engineer) WHERE engineer IS NOT NULL

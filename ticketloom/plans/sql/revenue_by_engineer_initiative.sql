SELECT
    engineer,
    list({initiative: initiative, total_revenue: revenue} ORDER BY initiative NULLS FIRST) AS kpis
FROM (SELECT engineer, initiative, sum(new_revenue) AS revenue FROM kpi_elements GROUP BY 1, 2)
WHERE engineer IS NOT NULL
GROUP BY 1
ORDER BY 1

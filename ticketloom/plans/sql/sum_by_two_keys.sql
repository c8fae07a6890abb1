SELECT engineer, initiative, sum(new_revenue) AS total_revenue FROM kpi_elements GROUP BY 1, 2

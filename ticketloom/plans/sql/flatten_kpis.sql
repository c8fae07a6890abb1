SELECT * FROM kpi_elements

SELECT engineer, initiative, year, grouping(engineer) = 1 AS all_engineers,
    grouping(initiative) = 1 AS all_initiatives, grouping(year) = 1 AS all_years,
    count(*) AS elements, sum(new_revenue) AS total_revenue
FROM (SELECT *, year(date)::INTEGER AS year FROM kpi_elements)
GROUP BY CUBE (engineer, initiative, year)
HAVING count(*) > 0

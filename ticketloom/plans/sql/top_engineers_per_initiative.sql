SELECT *, (rank() OVER (PARTITION BY initiative ORDER BY total_revenue DESC))::INTEGER
    AS revenue_rank
FROM (
    SELECT initiative, engineer, round(sum(new_revenue), 2) AS total_revenue
    FROM kpi_elements
    WHERE initiative IS NOT NULL AND engineer IS NOT NULL AND isfinite(new_revenue)
    GROUP BY 1, 2
)
QUALIFY revenue_rank <= 3

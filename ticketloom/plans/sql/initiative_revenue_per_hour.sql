WITH named AS (
    SELECT initiative, sum(new_revenue) AS revenue,
        finite_hours / count(*) OVER (PARTITION BY record_id) AS share
    FROM kpi_elements JOIN tickets USING (record_id)
    WHERE finite_hours IS NOT NULL
    GROUP BY record_id, finite_hours, initiative
)
SELECT initiative, count(*) AS records, sum(share) AS hours, sum(revenue) AS revenue,
    sum(revenue) / nullif(sum(share), 0) AS revenue_per_hour
FROM named
GROUP BY 1

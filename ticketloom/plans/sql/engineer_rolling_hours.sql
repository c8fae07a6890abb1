WITH days AS (
    SELECT engineer, date, sum(finite_hours) AS day_hours
    FROM tickets
    WHERE finite_hours IS NOT NULL
    GROUP BY 1, 2
)
SELECT d.engineer, d.date, d.day_hours, sum(w.day_hours) AS week_hours,
    count(*)::INTEGER AS active_days
FROM days d JOIN days w ON w.engineer = d.engineer AND w.date BETWEEN d.date - 6 AND d.date
GROUP BY 1, 2, 3

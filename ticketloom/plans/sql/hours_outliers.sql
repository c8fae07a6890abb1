WITH timed AS (
    SELECT record_id, engineer, num_hours FROM tickets WHERE finite_hours IS NOT NULL
), medians AS (
    SELECT engineer, list_sort(list(num_hours))[(count(*) + 1) // 2] AS median_hours
    FROM timed
    GROUP BY 1
)
SELECT record_id, engineer, num_hours, median_hours
FROM timed JOIN medians USING (engineer)
WHERE num_hours::DOUBLE > 8 * median_hours::DOUBLE

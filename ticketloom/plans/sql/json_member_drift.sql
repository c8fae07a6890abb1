WITH objects AS (
    SELECT strftime(landed_at, '%Y-%m') AS month, payload FROM json_lines WHERE NOT malformed
), members AS (
    SELECT month, unnest(map_entries(from_json(payload, '"MAP(VARCHAR, JSON)"'))) AS pair
    FROM objects
), counts AS (
    SELECT
        month,
        pair.key AS member,
        CASE coalesce(json_type(pair.value), 'NULL')
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object'
            WHEN 'NULL' THEN 'null'
            ELSE 'number'
        END AS json_type,
        count(*) AS records
    FROM members
    GROUP BY 1, 2, 3
)
SELECT
    *,
    records / (SELECT count(*) FROM objects o WHERE o.month = counts.month) AS share,
    month = min(month) OVER (PARTITION BY member, json_type) AS is_new
FROM counts

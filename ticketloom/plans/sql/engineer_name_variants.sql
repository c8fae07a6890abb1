SELECT engineer,
    first(engineer) OVER (PARTITION BY folded ORDER BY records DESC, engineer) AS preferred,
    records
FROM (
    SELECT engineer, count(*) AS records,
        trim(regexp_replace(lower(engineer), '[ \t\r\n\x{A0}]+', ' ', 'g'), ' ') AS folded
    FROM tickets
    WHERE engineer IS NOT NULL
    GROUP BY 1
)
QUALIFY count(*) OVER (PARTITION BY folded) > 1

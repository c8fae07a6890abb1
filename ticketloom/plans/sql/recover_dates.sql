WITH layouts(layout, pattern, format) AS (
    VALUES
        ('MM/dd/yyyy', '\d\d/\d\d/\d{4}', '%m/%d/%Y'),
        ('yyyy/MM/dd', '\d{4}/\d\d/\d\d', '%Y/%m/%d'),
        ('dd.MM.yyyy', '\d\d\.\d\d\.\d{4}', '%d.%m.%Y'),
        ('yyyyMMdd', '\d{8}', '%Y%m%d')
), lost AS (
    SELECT record_id, raw.date AS raw_date,
        regexp_replace(raw.date, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS text
    FROM tickets
    WHERE raw.date IS NOT NULL AND date IS NULL
), recovered AS (
    SELECT record_id, layout,
        CASE format
            WHEN '%m/%d/%Y' THEN try_strptime(text, '%m/%d/%Y')
            WHEN '%Y/%m/%d' THEN try_strptime(text, '%Y/%m/%d')
            WHEN '%d.%m.%Y' THEN try_strptime(text, '%d.%m.%Y')
            ELSE try_strptime(text, '%Y%m%d')
        END::DATE AS recovered_date
    FROM lost JOIN layouts ON regexp_full_match(text, pattern)
    WHERE year(recovered_date) >= 1
)
SELECT record_id, raw_date, layout, recovered_date FROM lost LEFT JOIN recovered USING (record_id)

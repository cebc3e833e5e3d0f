-- uses: csv_lines
WITH typed AS (
    SELECT file_id, line_no,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN NOT regexp_full_match(value, '[+-]?\d{1,9}(\.0)?') THEN 'bad_value'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN code END AS sku,
           CASE WHEN status = 'ok' THEN try_cast(week AS INT) END AS iso_week,
           CASE WHEN status = 'ok' THEN try_cast(value AS INT) END AS promo_flag
    FROM csv_lines WHERE feed = 'promo'
)
SELECT *, CASE WHEN status = 'ok' THEN row_number() OVER same > 1 END AS is_repeat
FROM typed
WINDOW same AS (PARTITION BY sku, iso_week, promo_flag ORDER BY file_id, line_no)

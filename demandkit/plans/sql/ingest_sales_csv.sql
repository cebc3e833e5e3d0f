-- uses: csv_lines
SELECT file_id, line_no,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN value IS NULL THEN 'ok'
            WHEN regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(value AS DOUBLE)) THEN 'ok'
            ELSE 'bad_value' END AS status,
       CASE WHEN status = 'ok' THEN code END AS sku,
       CASE WHEN status = 'ok' THEN try_cast(week AS INT) END AS iso_week,
       CASE WHEN status = 'ok' THEN try_cast(value AS DOUBLE) END AS sales
FROM csv_lines WHERE feed = 'sales'

-- uses: csv_lines
SELECT file_id, line_no, coalesce(fault, 'ok') AS status,
       CASE WHEN fault IS NULL THEN try_cast(week AS INT) END AS iso_week,
       CASE WHEN fault IS NULL THEN value END AS season,
       CASE WHEN fault IS NULL THEN row_number() OVER same = 1 END AS is_first
FROM csv_lines WHERE feed = 'season'
WINDOW same AS (PARTITION BY fault, week ORDER BY file_id, line_no)

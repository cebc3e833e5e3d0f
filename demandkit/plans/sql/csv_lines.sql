-- The data lines of all three feeds with their code, week and value as text, and any fault
-- that doesn't depend on the value's type.
WITH files AS (
    SELECT 'sales' AS feed, 'sku' AS code_name, 'sales' AS value_name, * FROM sales_files
    UNION ALL SELECT 'promo', 'ean', 'promo_flag', * FROM promo_files
    UNION ALL SELECT 'season', 'iso_week', 'season', * FROM season_files
), lines AS (
    SELECT feed, code_name, value_name, file_id,
           generate_subscripts(parts, 1)::INT AS line_no, unnest(parts) AS line
    FROM (SELECT *, regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS parts
          FROM files)
), split AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        trim(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, ' ')
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
    FROM lines
), headers AS (
    SELECT feed, file_id, [
        translate(f, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR f IN fields
    ] AS header
    FROM split WHERE line_no = 1
), located AS (
    SELECT *, [CASE WHEN f NOT IN ('', 'NA', 'NaN', 'null') THEN f END FOR f IN fields] AS cells,
           list_position(header, code_name) AS code_at,
           list_position(header, 'iso_week') AS week_at,
           list_position(header, value_name) AS value_at
    FROM split JOIN headers USING (feed, file_id)
    WHERE line_no > 1 AND line <> ''
)
SELECT feed, file_id, line_no,
       cells[code_at] AS code, cells[week_at] AS week, cells[value_at] AS value,
       CASE WHEN code_at + week_at + value_at IS NULL THEN 'bad_header'
            WHEN len(fields) IS DISTINCT FROM len(header) THEN 'malformed'
            WHEN code IS NULL OR week IS NULL THEN 'missing_key'
            WHEN NOT regexp_full_match(week, '[0-9]{6}') THEN 'bad_week' END AS fault
FROM located

-- uses: ingest_sales_csv
SELECT file_id, file_name, deliveries, count(*) FILTER (status = 'ok') AS ok_lines,
       count(*) FILTER (status <> 'ok') AS rejected_lines, coalesce(sum(sales), 0) AS total_sales,
       min(iso_week) AS first_week, max(iso_week) AS last_week
FROM (SELECT min(file_id) AS file_id, file_name, count(*) AS deliveries
      FROM sales_files GROUP BY file_name, body)
LEFT JOIN ingest_sales_csv USING (file_id)
GROUP BY ALL

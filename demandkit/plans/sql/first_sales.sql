-- uses: valid_sales
SELECT sku, iso_week, row_no, sales, count(*) OVER (PARTITION BY sku, iso_week) AS n_rows
FROM valid_sales
QUALIFY row_number() OVER (PARTITION BY sku, iso_week ORDER BY row_no) = 1

-- uses: prepare_panel
SELECT sku, iso_week, sales,
       sales - lag(sales, 1) OVER w AS diff_1, sales - lag(sales, 2) OVER w AS diff_2,
       sales - lag(sales, 4) OVER w AS diff_4, sales - lag(sales, 13) OVER w AS diff_13
FROM prepare_panel
WINDOW w AS (PARTITION BY sku ORDER BY t)

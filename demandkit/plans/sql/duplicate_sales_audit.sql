-- uses: prepare_panel
SELECT sku, iso_week, count(*) AS n_rows, count(DISTINCT v.sales) AS n_values,
       arg_min(v.sales, row_no) AS first_sales, arg_max(v.sales, row_no) AS last_sales,
       sum(v.sales) AS total_sales, p.sales AS kept_sales,
       total_sales - coalesce(p.sales, 0) AS dropped_sales
FROM valid_sales v LEFT JOIN prepare_panel p USING (sku, iso_week)
GROUP BY sku, iso_week, p.sales
HAVING count(*) >= 2

-- uses: prepare_panel
SELECT grouping(iso_year, season, promoted)::INT AS rolled_up, iso_year, season, promoted,
       count(*) AS n_rows, count(DISTINCT sku) FILTER (sales > 0) AS selling_skus,
       sum(sales) AS total_sales, avg(sales) AS mean_sales
FROM (SELECT *, floor(iso_week / 100)::INT AS iso_year, promo_flag <> 0 AS promoted
      FROM prepare_panel)
GROUP BY CUBE (iso_year, season, promoted)
HAVING count(*) > 0

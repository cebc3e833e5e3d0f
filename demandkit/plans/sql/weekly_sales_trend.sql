-- uses: prepare_panel
SELECT iso_week, sum(sales) AS total_sales,
       coalesce(sum(sales) FILTER (promo_flag <> 0), 0) AS promoted_sales, count(*) AS n_skus,
       count(*) FILTER (sales > 0) AS selling_skus, count(*) FILTER (t = 0) AS launched_skus
FROM prepare_panel GROUP BY iso_week

-- uses: prepare_panel
SELECT sku, iso_week, sales,
       least(greatest(sales, mean - 3 * sd), mean + 3 * sd) AS capped_3sd,
       least(greatest(sales, mean - 2 * sd), mean + 2 * sd) AS capped_2sd
FROM prepare_panel
JOIN (SELECT sku, avg(sales) AS mean, coalesce(stddev_samp(sales), 0) AS sd
      FROM prepare_panel GROUP BY sku) USING (sku)

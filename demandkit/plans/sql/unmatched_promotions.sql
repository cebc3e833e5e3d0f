-- uses: prepare_panel
SELECT sku AS ean, iso_week, promo_flag, n_rows,
       CASE WHEN sku NOT IN (SELECT sku FROM valid_sales) THEN 'unknown_sku'
            WHEN launch IS NULL THEN 'never_sold'
            WHEN iso_week > (SELECT max(iso_week) FROM prepare_panel) THEN 'future'
            WHEN iso_week < launch THEN 'before_launch'
            ELSE 'week_absent' END AS reason
FROM first_promos
ANTI JOIN prepare_panel USING (sku, iso_week)
LEFT JOIN (SELECT sku, iso_week AS launch FROM prepare_panel WHERE t = 0) USING (sku)
WHERE promo_flag <> 0

-- uses: first_promos, first_sales
SELECT sku, iso_week, promo_flag, row_no IS NOT NULL AS is_reported, sales
FROM first_promos LEFT JOIN first_sales USING (sku, iso_week)
WHERE promo_flag <> 0

-- uses: continuous_sales, first_promos, week_seasons
SELECT sku, iso_week, sales, coalesce(promo_flag, 0) AS promo_flag, season,
       (row_number() OVER (PARTITION BY sku ORDER BY iso_week) - 1)::INT AS t,
       (count(*) OVER (PARTITION BY sku))::INT AS n
FROM continuous_sales
LEFT JOIN first_promos USING (sku, iso_week)
LEFT JOIN week_seasons USING (iso_week)
WHERE copy_no = 1

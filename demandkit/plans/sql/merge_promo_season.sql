-- uses: continuous_sales
SELECT sku, iso_week, s.row_no, sales, coalesce(promo_flag, 0) AS promo_flag, season
FROM continuous_sales s
LEFT JOIN (SELECT DISTINCT ean AS sku, iso_week, promo_flag FROM weekly_promos)
    USING (sku, iso_week)
LEFT JOIN season_calendar USING (iso_week)

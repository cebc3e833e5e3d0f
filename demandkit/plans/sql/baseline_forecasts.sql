-- uses: feature_matrix, ewma_smoothing
SELECT sku, iso_week, p.sales,
       greatest(lag(p.sales) OVER w, 0) AS naive,
       CASE WHEN t >= 52 THEN greatest(lag(p.sales, 52) OVER w, 0) END AS seasonal_naive,
       greatest(avg(p.sales) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING), 0) AS lag_mean,
       greatest(lag(ewma_13) OVER w, 0) AS smoothed,
       greatest(coalesce(avg(p.sales) FILTER (is_train) OVER cell,
                         avg(p.sales) FILTER (is_train) OVER (PARTITION BY sku)), 0) AS cell_mean
FROM prepare_panel p
JOIN feature_matrix USING (sku, iso_week)
JOIN ewma_smoothing USING (sku, iso_week)
WINDOW w AS (PARTITION BY sku ORDER BY t), cell AS (PARTITION BY sku, p.promo_flag, season)
QUALIFY is_test

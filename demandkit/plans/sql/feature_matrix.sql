-- uses: prepare_panel
SELECT sku, iso_week, sales, promo_flag,
       nullif(season, min(season) OVER series) AS season_level,
       greatest(count(DISTINCT season) OVER series - 1, 0)::INT AS n_levels,
       lag(sales, 1, -999) OVER w AS lag_1, lag(sales, 2, -999) OVER w AS lag_2,
       lag(sales, 3, -999) OVER w AS lag_3, lag(sales, 4, -999) OVER w AS lag_4,
       t <= round_even(n * 70 / 100, 0) AS is_train,
       t >= round_even(n * 70 / 100, 0) AS is_test
FROM prepare_panel
WINDOW series AS (PARTITION BY sku), w AS (PARTITION BY sku ORDER BY t)

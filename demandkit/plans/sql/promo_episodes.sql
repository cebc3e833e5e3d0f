-- uses: prepare_panel
WITH runs AS (
    SELECT sku, min(t) AS first_t, max(t) AS last_t, min(iso_week) AS start_week,
           max(iso_week) AS end_week, count(*)::INT AS n_weeks, sum(sales) AS total_sales
    FROM (SELECT *, t - row_number() OVER (PARTITION BY sku ORDER BY t) AS run
          FROM prepare_panel WHERE promo_flag <> 0)
    GROUP BY sku, run
)
SELECT sku, start_week, end_week, n_weeks, total_sales,
       avg(sales) FILTER (promo_flag = 0 AND t BETWEEN first_t - 4 AND first_t) AS before_mean,
       avg(sales) FILTER (promo_flag = 0 AND t BETWEEN last_t AND last_t + 4) AS after_mean,
       total_sales - n_weeks * before_mean AS uplift
FROM runs JOIN prepare_panel USING (sku)
GROUP BY sku, start_week, end_week, n_weeks, total_sales

-- uses: prepare_panel, first_sales
WITH runs AS (
    SELECT sku, min(t) AS first_t, min(iso_week) AS start_week, max(iso_week) AS end_week,
           count(*)::INT AS n_weeks, count_if(row_no IS NULL)::INT AS unreported_weeks,
           count_if(promo_flag <> 0)::INT AS promoted_weeks
    FROM (SELECT p.*, row_no, t - row_number() OVER (PARTITION BY sku ORDER BY t) AS run
          FROM prepare_panel p LEFT JOIN first_sales USING (sku, iso_week) WHERE p.sales = 0)
    GROUP BY sku, run
)
SELECT sku, start_week, end_week, n_weeks, unreported_weeks, promoted_weeks,
       avg(sales) FILTER (t BETWEEN first_t - 13 AND first_t - 1) AS prior_mean,
       end_week = max(iso_week) AS is_open
FROM runs JOIN prepare_panel USING (sku)
GROUP BY sku, start_week, end_week, n_weeks, unreported_weeks, promoted_weeks

-- uses: prepare_panel
SELECT *, quantile_cont(sales, 0.25) OVER box AS q1, quantile_cont(sales, 0.75) OVER box AS q3,
       sales < q1 - 1.5 * (q3 - q1) - 1e-9 AS is_low,
       sales > q3 + 1.5 * (q3 - q1) + 1e-9 AS is_high
FROM prepare_panel WHERE season IS NOT NULL
WINDOW box AS (PARTITION BY sku, season)

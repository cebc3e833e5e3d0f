-- uses: prepare_panel
WITH measured AS (
    SELECT sku, n, count_if(sales > 0)::INT AS demand_weeks,
           n / nullif(count_if(sales > 0), 0) AS mean_interval,
           var_samp(sales) FILTER (sales > 0) / pow(avg(sales) FILTER (sales > 0), 2) AS cv2
    FROM prepare_panel GROUP BY sku, n
)
SELECT *, CASE WHEN demand_weeks < 2 THEN 'too_few'
               WHEN mean_interval >= 1.32 - 1e-9 AND cv2 >= 0.49 - 1e-9 THEN 'lumpy'
               WHEN mean_interval >= 1.32 - 1e-9 THEN 'intermittent'
               WHEN cv2 >= 0.49 - 1e-9 THEN 'erratic'
               ELSE 'smooth' END AS demand_class
FROM measured

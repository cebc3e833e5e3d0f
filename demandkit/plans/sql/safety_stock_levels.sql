-- uses: ewma_smoothing
WITH lead_times AS (
    SELECT sku, t, greatest(4 * ewma_13, 0) AS forecast,
           CASE WHEN t + 4 < n THEN sum(p.sales) OVER ahead - forecast END AS shortfall
    FROM prepare_panel p JOIN ewma_smoothing USING (sku, iso_week)
    WINDOW ahead AS (PARTITION BY sku ORDER BY t ROWS BETWEEN 1 FOLLOWING AND 4 FOLLOWING)
)
SELECT sku, count(shortfall)::INT AS windows, arg_max(forecast, t) AS lead_demand,
       CASE WHEN windows > 0 THEN greatest(quantile_cont(shortfall, 0.95), 0) END AS safety_stock,
       lead_demand + safety_stock AS reorder_point
FROM lead_times GROUP BY sku

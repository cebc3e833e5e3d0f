-- uses: ewma_smoothing
WITH levels AS (
    SELECT sku, t, unnest([2, 4, 8, 13]) AS span, unnest([ewma_2, ewma_4, ewma_8, ewma_13]) AS level
    FROM prepare_panel JOIN ewma_smoothing USING (sku, iso_week)
), errors AS (
    SELECT o.sku, span, horizon, p.sales, greatest(level, 0) - p.sales AS miss
    FROM (SELECT *, unnest([1, 4, 13]) AS horizon FROM levels) o
    JOIN prepare_panel p ON p.sku = o.sku AND p.t = o.t + horizon
)
SELECT sku, span, horizon, count(*)::INT AS origins, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse, avg(miss) AS bias,
       sum(abs(miss)) / nullif(sum(abs(sales)), 0) AS wape
FROM errors GROUP BY ALL

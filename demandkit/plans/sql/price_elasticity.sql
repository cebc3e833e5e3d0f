-- uses: prepare_panel, continuous_sales
WITH usable AS (
    SELECT p.sku, (p.promo_flag, p.season) AS cell,
           ln(unit_price) - avg(ln(unit_price)) OVER cell AS x,
           ln(p.sales) - avg(ln(p.sales)) OVER cell AS y
    FROM prepare_panel p
    JOIN continuous_sales c USING (sku, iso_week)
    JOIN weekly_sales s ON s.row_no = c.row_no
    WHERE copy_no = 1 AND p.sales > 0 AND isfinite(unit_price) AND unit_price > 0
    WINDOW cell AS (PARTITION BY p.sku, p.promo_flag, p.season)
), sloped AS (
    SELECT *, sum(x * y) OVER series / sum(x * x) OVER series AS slope
    FROM usable WINDOW series AS (PARTITION BY sku)
), fitted AS (
    SELECT sku, count(x)::INT AS n_weeks, count(DISTINCT cell)::INT AS n_cells,
           n_weeks - n_cells - 1 AS df, sum(x * x) AS v, any_value(slope) AS b,
           sum((y - slope * x) ^ 2) AS misfit
    FROM (SELECT DISTINCT sku FROM prepare_panel) LEFT JOIN sloped USING (sku)
    GROUP BY sku
)
SELECT sku, n_weeks, n_cells, CASE WHEN df >= 1 AND v >= 1e-9 THEN b END AS elasticity,
       CASE WHEN df >= 1 AND v >= 1e-9 THEN sqrt(misfit / (df * v)) END AS std_error
FROM fitted

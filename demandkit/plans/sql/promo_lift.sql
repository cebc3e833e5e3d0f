-- uses: prepare_panel
WITH compared AS (
    SELECT *, promo_flag <> 0 AS promoted,
           sales - avg(sales) FILTER (promo_flag = 0) OVER (PARTITION BY sku, season) AS extra
    FROM prepare_panel
)
SELECT sku, count_if(promoted)::INT AS promo_weeks, count_if(NOT promoted)::INT AS base_weeks,
       avg(sales) FILTER (promoted) AS promo_mean, avg(sales) FILTER (NOT promoted) AS base_mean,
       CASE WHEN base_mean > 1e-9 THEN promo_mean / base_mean END AS lift,
       (count(extra) FILTER (promoted))::INT AS matched_weeks,
       sum(extra) FILTER (promoted) AS extra_sales
FROM compared GROUP BY sku

-- uses: first_sales
SELECT sku, iso_week, sales, avg(sales) OVER recent AS recent_mean,
       stddev_samp(sales) OVER recent AS recent_sd, if(sales > recent_mean, 'high', 'low') AS side
FROM first_sales
WINDOW recent AS (PARTITION BY sku ORDER BY iso_week ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 13 AND abs(sales - recent_mean) > 3 * recent_sd + 1e-6

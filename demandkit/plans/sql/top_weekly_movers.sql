-- uses: prepare_panel
SELECT a.iso_week, if(a.sales > b.sales, 'up', 'down') AS direction,
       (row_number() OVER w)::INT AS place, a.sku, a.sales, b.sales AS last_year_sales,
       a.sales - b.sales AS delta, a.promo_flag, b.promo_flag AS last_year_flag
FROM prepare_panel a JOIN prepare_panel b ON b.sku = a.sku AND b.iso_week = a.iso_week::BIGINT - 100
WHERE a.sales <> b.sales
WINDOW w AS (PARTITION BY a.iso_week, a.sales > b.sales ORDER BY abs(a.sales - b.sales) DESC, a.sku)
QUALIFY place <= 10

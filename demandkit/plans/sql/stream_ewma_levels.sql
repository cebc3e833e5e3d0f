-- uses: ewma_smoothing
SELECT sku, min(iso_week) OVER series AS first_week, iso_week AS last_week,
       (count(*) OVER series)::INT AS n, sales AS last_sales, ewma_2, ewma_4, ewma_8, ewma_13
FROM ewma_smoothing
WINDOW series AS (PARTITION BY sku)
QUALIFY iso_week = max(iso_week) OVER series

SELECT ean AS sku, iso_week, coalesce(promo_flag, 0) AS promo_flag,
       count(*) OVER (PARTITION BY ean, iso_week) AS n_rows
FROM weekly_promos
WHERE ean IS NOT NULL AND iso_week IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ean, iso_week ORDER BY row_no) = 1

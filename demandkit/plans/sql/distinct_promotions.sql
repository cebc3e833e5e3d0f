SELECT DISTINCT ean AS sku, iso_week, promo_flag
FROM weekly_promos
WHERE ean IS NOT NULL AND iso_week IS NOT NULL

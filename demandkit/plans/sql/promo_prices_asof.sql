SELECT p.row_no, p.ean AS sku, p.iso_week,
       s.row_no AS price_row_no, s.loaded_at AS price_loaded_at, s.unit_price,
       CASE WHEN p.discount_pct BETWEEN 0 AND 100
            THEN s.unit_price * (1 - p.discount_pct / 100) END AS promo_price
FROM weekly_promos p
LEFT JOIN (FROM weekly_sales WHERE isfinite(unit_price) AND unit_price > 0) s
    ON s.sku = p.ean AND s.loaded_at < p.loaded_at AND s.loaded_at >= p.loaded_at - INTERVAL 91 DAY
QUALIFY row_number() OVER (PARTITION BY p.row_no ORDER BY s.loaded_at DESC, s.row_no) = 1

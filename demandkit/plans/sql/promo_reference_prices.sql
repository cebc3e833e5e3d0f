-- uses: real_weeks
WITH prices AS (
    SELECT sku, monday, unit_price FROM weekly_sales JOIN real_weeks USING (iso_week)
    WHERE isfinite(unit_price) AND unit_price > 0
    QUALIFY row_number() OVER (PARTITION BY sku, iso_week ORDER BY row_no) = 1
), promoted AS (
    SELECT ean AS sku, iso_week, monday,
           CASE WHEN isfinite(discount_pct) THEN discount_pct END AS discount_pct
    FROM weekly_promos JOIN real_weeks USING (iso_week) WHERE ean IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ean, iso_week ORDER BY row_no) = 1 AND promo_flag != 0
), days AS (
    SELECT *, monday - unnest(range(1, 31))::INT AS day FROM promoted
)
SELECT d.sku, iso_week, discount_pct, count(past.unit_price)::INT AS priced_days,
       min(past.unit_price) AS lowest_price, avg(past.unit_price) AS mean_price,
       own.unit_price AS promo_price,
       100 * (1 - own.unit_price / min(past.unit_price)) AS true_discount_pct
FROM days d
ASOF LEFT JOIN prices past ON past.sku = d.sku AND past.monday <= d.day
LEFT JOIN prices own ON own.sku = d.sku AND own.monday = d.monday
GROUP BY d.sku, iso_week, discount_pct, own.unit_price

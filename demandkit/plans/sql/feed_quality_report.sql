WITH rows AS (
    SELECT 'sales' AS feed, sku AS code, iso_week,
           CASE WHEN isfinite(sales) THEN (sales + 0.0)::VARCHAR END AS value,
           isfinite(sales) AND sales < 0 AS is_odd
    FROM weekly_sales
    UNION ALL
    SELECT 'promo', ean, iso_week, promo_flag::VARCHAR, promo_flag NOT IN (0, 1) FROM weekly_promos
    UNION ALL
    SELECT 'season', '', iso_week, season, season LIKE ' %' OR season LIKE '% ' FROM season_calendar
), marked AS (
    SELECT *, code IS NOT NULL AND iso_week IS NOT NULL AS keyed,
           count(DISTINCT [value]) OVER (PARTITION BY feed, code, iso_week) > 1 AS conflicts
    FROM rows
)
SELECT feed, count(keyed) AS n_rows, count(*) FILTER (NOT keyed) AS null_key_rows,
       count(DISTINCT (code, iso_week)) FILTER (keyed) AS n_keys,
       count(*) FILTER (keyed AND value IS NULL) AS null_value_rows,
       count(*) FILTER (keyed AND is_odd) AS odd_value_rows,
       count(*) FILTER (keyed) - count(DISTINCT (code, iso_week, value)) FILTER (keyed)
           AS repeated_rows,
       count(DISTINCT (code, iso_week)) FILTER (keyed AND conflicts) AS conflicting_keys
FROM (SELECT unnest(['sales', 'promo', 'season']) AS feed) LEFT JOIN marked USING (feed)
GROUP BY feed

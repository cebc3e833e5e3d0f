-- uses: valid_sales
SELECT sku, loaded_at AS last_seen_at, loaded_at + INTERVAL 28 DAY AS alert_at,
       lead(loaded_at) OVER (PARTITION BY sku ORDER BY loaded_at) AS resumed_at
FROM (SELECT DISTINCT sku, loaded_at FROM valid_sales)
QUALIFY coalesce(resumed_at, max(loaded_at) OVER ()) > alert_at

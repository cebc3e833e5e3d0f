-- uses: valid_sales, real_weeks, week_seasons
WITH reported AS (
    SELECT iso_week, count(*) AS row_count, count(DISTINCT sku) AS sku_count
    FROM valid_sales GROUP BY iso_week
), known AS (
    SELECT iso_week FROM reported JOIN real_weeks USING (iso_week)
)
SELECT iso_week,
       CASE WHEN monday IS NULL THEN 'not_a_week'
            WHEN row_count IS NULL THEN 'unreported' ELSE 'ok' END AS status,
       monday, coalesce(row_count, 0) AS n_rows, coalesce(sku_count, 0) AS n_skus, season
FROM (SELECT * FROM reported FULL JOIN real_weeks USING (iso_week))
LEFT JOIN week_seasons USING (iso_week)
WHERE row_count > 0
   OR iso_week BETWEEN (SELECT min(iso_week) FROM known) AND (SELECT max(iso_week) FROM known)

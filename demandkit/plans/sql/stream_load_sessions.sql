-- uses: valid_sales
WITH marked AS (
    SELECT *, loaded_at > lag(loaded_at) OVER in_order + INTERVAL 6 HOUR AS opens
    FROM valid_sales WINDOW in_order AS (PARTITION BY iso_week ORDER BY loaded_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY iso_week ORDER BY loaded_at) AS session
    FROM marked
)
SELECT iso_week, min(loaded_at) AS started_at, max(loaded_at) AS ended_at, count(*) AS n_rows,
       count(DISTINCT sku) AS n_skus, sum(sales) AS total_sales
FROM numbered
GROUP BY iso_week, session

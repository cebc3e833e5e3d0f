-- uses: valid_sales
WITH grid AS (
    SELECT sku, unnest((SELECT list(DISTINCT iso_week) FROM valid_sales)) AS iso_week
    FROM (SELECT DISTINCT sku FROM valid_sales)
), started AS (
    SELECT sku, iso_week, row_no, coalesce(v.sales, 0) AS sales
    FROM grid LEFT JOIN valid_sales v USING (sku, iso_week)
    QUALIFY bool_or(v.sales <> 0) OVER (PARTITION BY sku ORDER BY iso_week, row_no)
)
SELECT sku, iso_week, row_number() OVER (PARTITION BY sku, iso_week ORDER BY row_no) AS copy_no,
       row_no, sales
FROM started

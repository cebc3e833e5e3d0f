-- uses: first_sales
SELECT sku, iso_week, row_no IS NOT NULL AS is_reported, coalesce(sales, 0) AS sales
FROM (SELECT sku, unnest((SELECT list(DISTINCT iso_week) FROM valid_sales)) AS iso_week
      FROM (SELECT DISTINCT sku FROM valid_sales))
LEFT JOIN first_sales USING (sku, iso_week)

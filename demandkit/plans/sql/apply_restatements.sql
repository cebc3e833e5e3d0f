-- uses: sales_version_history
SELECT sku, iso_week, coalesce(latest.sales, first_sales.sales) AS sales,
       CASE WHEN change_id IS NULL THEN 'original'
            WHEN row_no IS NULL THEN 'added' ELSE 'restated' END AS origin,
       change_id
FROM first_sales
FULL JOIN (SELECT * FROM sales_version_history WHERE valid_to IS NULL) latest USING (sku, iso_week)
WHERE withdrawn IS NOT TRUE

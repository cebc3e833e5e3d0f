-- uses: first_sales
WITH changes AS (
    SELECT sku, iso_week,
           (row_number() OVER (PARTITION BY sku, iso_week ORDER BY changed_at, change_id))::INT
               AS version_no,
           change_id,
           CASE WHEN withdrawn THEN NULL WHEN isfinite(sales) THEN sales ELSE 0 END AS sales,
           coalesce(withdrawn, false) AS withdrawn, reason, changed_at AS valid_from
    FROM (SELECT DISTINCT ON (change_id) * FROM sales_restatements)
    WHERE sku IS NOT NULL AND iso_week IS NOT NULL
)
SELECT *, lead(valid_from) OVER (PARTITION BY sku, iso_week ORDER BY version_no) AS valid_to
FROM (SELECT * FROM changes
      UNION ALL
      SELECT sku, iso_week, 0, NULL, sales, false, NULL, NULL
      FROM first_sales SEMI JOIN changes USING (sku, iso_week))

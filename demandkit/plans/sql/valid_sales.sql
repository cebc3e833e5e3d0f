-- Sales rows with a full key, and missing or infinite sales as 0.
SELECT * REPLACE (CASE WHEN isfinite(sales) THEN sales ELSE 0 END AS sales)
FROM weekly_sales
WHERE sku IS NOT NULL AND iso_week IS NOT NULL

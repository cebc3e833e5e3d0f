SELECT l_partkey::VARCHAR AS sku,
       (isoyear(l_shipdate) * 100 + week(l_shipdate))::INT AS iso_week,
       count(*) AS n_lines,
       sum(CASE WHEN isfinite(l_quantity) THEN l_quantity ELSE 0 END) AS sales
FROM lineitem
WHERE l_partkey IS NOT NULL AND l_shipdate IS NOT NULL
GROUP BY ALL

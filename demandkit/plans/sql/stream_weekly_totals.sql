-- uses: valid_sales, real_weeks
SELECT iso_week, count(*) AS n_rows, sum(sales) AS total_sales,
       CASE WHEN monday IS NOT NULL THEN count(*) FILTER (is_late) END AS late_rows,
       CASE WHEN monday IS NOT NULL THEN coalesce(sum(sales) FILTER (is_late), 0) END AS late_sales,
       max(loaded_at) AS last_loaded_at
FROM (SELECT *, loaded_at >= monday + INTERVAL 14 DAY AS is_late
      FROM valid_sales LEFT JOIN real_weeks USING (iso_week))
GROUP BY iso_week, monday

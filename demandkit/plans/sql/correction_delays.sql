WITH corrected AS (
    SELECT s.iso_week, c.change_id, c.withdrawn,
           date_sub('day', s.loaded_at, c.changed_at) AS days_stood,
           CASE WHEN c.withdrawn IS NOT TRUE AND isfinite(c.sales) AND isfinite(s.sales)
                THEN abs(c.sales - s.sales) END AS change
    FROM weekly_sales s
    LEFT JOIN sales_restatements c
        ON c.sku = s.sku AND c.iso_week = s.iso_week AND c.changed_at >= s.loaded_at
    WHERE s.sku IS NOT NULL AND s.iso_week IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY s.row_no ORDER BY c.changed_at, c.change_id DESC) = 1
)
SELECT iso_week, count(*) AS n_rows, count(change_id) AS corrected_rows,
       count(*) FILTER (withdrawn) AS withdrawn_rows, avg(days_stood) AS mean_days,
       list(days_stood ORDER BY days_stood)[(9 * count(days_stood) + 9) // 10] AS settled_days,
       max(days_stood) AS longest_days, avg(change) AS mean_change
FROM corrected
GROUP BY iso_week

-- uses: prepare_panel
WITH trends AS (
    SELECT *, t % 52 AS phase,
           CASE WHEN t >= 26 AND t < n - 26 THEN
               (avg(sales) OVER (w ROWS BETWEEN 26 PRECEDING AND 25 FOLLOWING)
                + avg(sales) OVER (w ROWS BETWEEN 25 PRECEDING AND 26 FOLLOWING)) / 2 END AS trend
    FROM prepare_panel WHERE n >= 104
    WINDOW w AS (PARTITION BY sku ORDER BY t)
), phases AS (
    SELECT sku, phase,
           avg(sales - trend) - avg(avg(sales - trend)) OVER (PARTITION BY sku) AS seasonal
    FROM trends GROUP BY sku, phase
)
SELECT sku, iso_week, sales, trend, seasonal, sales - trend - seasonal AS remainder
FROM trends JOIN phases USING (sku, phase)

-- uses: prepare_panel
WITH demands AS (
    SELECT *, t - lag(t, 1, -1) OVER w AS gap,
           if(row_number() OVER w = 1, 1, 0.1)
           * pow(0.9, count(*) OVER (PARTITION BY sku) - row_number() OVER w) AS weight
    FROM prepare_panel WHERE sales > 0
    WINDOW w AS (PARTITION BY sku ORDER BY t)
)
SELECT sku, count(*)::INT AS demand_weeks, sum(weight * sales) AS demand_size,
       sum(weight * gap) AS demand_interval, demand_size / demand_interval AS forecast,
       n - 1 - max(t) AS idle_weeks
FROM demands GROUP BY sku, n

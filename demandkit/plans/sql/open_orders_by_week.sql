WITH lines AS (
    SELECT l_partkey, l_orderkey, o_orderdate::DATE AS ordered, l_shipdate::DATE AS shipped,
           CASE WHEN isfinite(l_quantity) THEN l_quantity ELSE 0 END AS units
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey
    WHERE l_partkey IS NOT NULL AND ordered IS NOT NULL AND shipped IS NOT NULL
), weeks AS (
    SELECT DISTINCT date_trunc('week', unnest([ordered, shipped]))::DATE AS week_start FROM lines
)
SELECT l_partkey, week_start, count(*) AS open_lines, count(DISTINCT l_orderkey) AS open_orders,
       sum(units) AS open_units, (week_start + 6 - min(ordered))::INT AS oldest_days
FROM lines JOIN weeks ON ordered <= week_start + 6 AND shipped > week_start + 6
GROUP BY l_partkey, week_start

-- uses: prepare_panel
WITH volumes AS (
    SELECT sku, sum(greatest(sales, 0))::DECIMAL(30, 3) AS units FROM prepare_panel GROUP BY sku
), ranked AS (
    SELECT *, row_number() OVER w AS place, sum(units) OVER w AS so_far, sum(units) OVER () AS total
    FROM volumes
    WINDOW w AS (ORDER BY units DESC, sku)
)
SELECT sku, units::DOUBLE AS volume, place, so_far / nullif(total, 0) AS cumulative_share,
       CASE WHEN so_far - units < 0.8 * total THEN 'A'
            WHEN so_far - units < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked

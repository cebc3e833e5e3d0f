-- uses: season_fences
SELECT sku, season, count(*)::INT AS n_rows, q1, median(sales) AS median, q3,
       least(min(sales) FILTER (NOT is_low), q1) AS whisker_low,
       greatest(max(sales) FILTER (NOT is_high), q3) AS whisker_high,
       count_if(is_low OR is_high)::INT AS n_fliers
FROM season_fences GROUP BY sku, season, q1, q3

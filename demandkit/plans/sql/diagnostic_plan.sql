-- uses: prepare_panel
WITH wanted AS (
    SELECT sku, n,
           unnest(['adf', 'adf', 'adf', 'acf', 'acf', 'acf', 'pacf', 'pacf', 'pacf']) AS statistic,
           unnest([1, 4, 13, 1, 4, 13, 2, 4, 13]) AS d
    FROM (SELECT DISTINCT sku, n FROM prepare_panel)
)
SELECT *, greatest(n - d, 0) AS m,
       CASE WHEN statistic = 'acf' AND m >= 2
                THEN least(ceil(10 * log10(greatest(m, 1))), m - 1)::INT
            WHEN statistic = 'pacf' AND n // 2 > greatest(d, 3)
                THEN n // 2 - greatest(d, 3) END AS top_lag
FROM wanted WHERE d < 13 OR n > 100

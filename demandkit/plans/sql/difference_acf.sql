-- uses: prepare_panel
WITH differences AS (
    SELECT sku, d, t, n - d AS m, sales - lag(sales, d) OVER (PARTITION BY sku, d ORDER BY t) AS x
    FROM (SELECT *, unnest([1, 4, 13]) AS d FROM prepare_panel)
    WHERE d < 13 OR n > 100
), centred AS (
    SELECT *, x - avg(x) OVER series AS z
    FROM differences WHERE t >= d
    WINDOW series AS (PARTITION BY sku, d)
    QUALIFY max(x) OVER series - min(x) OVER series >= 1e-9
), covariances AS (
    SELECT a.sku, a.d, a.m, a.k, sum(a.z * b.z) AS c
    FROM (SELECT *, unnest(range(ceil(10 * log10(m))::INT + 1)) AS k FROM centred) a
    JOIN centred b ON b.sku = a.sku AND b.d = a.d AND b.t = a.t + a.k
    GROUP BY ALL
), correlations AS (
    SELECT *, c / first_value(c) OVER (PARTITION BY sku, d ORDER BY k) AS acf FROM covariances
)
SELECT sku, d, k::INT AS lag, acf,
       coalesce(1.959964 * sqrt((1 + 2 * sum(if(k = 0, 0, acf * acf)) OVER earlier) / m), 0) AS band
FROM correlations
WINDOW earlier AS (PARTITION BY sku, d ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)

-- uses: prepare_panel
WITH histories AS (
    SELECT *, list_reverse(list(sales) OVER (PARTITION BY sku ORDER BY t)) AS newest_first
    FROM prepare_panel
), smoothed AS (
    SELECT *, [
        list_dot_product(newest_first, weights) / list_sum(weights)
        FOR weights IN [[pow(1 - 2 / (s + 1), i) FOR i IN range(t + 1)] FOR s IN [2, 4, 8, 13]]
    ] AS means
    FROM histories
)
SELECT sku, iso_week, sales,
       means[1] AS ewma_2, means[2] AS ewma_4, means[3] AS ewma_8, means[4] AS ewma_13
FROM smoothed

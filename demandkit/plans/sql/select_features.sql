-- uses: feature_matrix
WITH dummies AS (
    SELECT sku, list_sort(list_distinct(list('season_' || season_level))) AS names
    FROM feature_matrix GROUP BY sku
), models AS (
    SELECT sku, 'rf' AS model, ['promo_flag'] || names AS names FROM dummies
    UNION ALL
    SELECT sku, 'xgb', ['promo_flag', 'lag_1', 'lag_2', 'lag_3', 'lag_4'] || names FROM dummies
)
SELECT sku, model, generate_subscripts(names, 1)::INT AS place, unnest(names) AS feature
FROM models

WITH codes AS (
    SELECT code, count(*) FILTER (in_sales) AS sales_rows,
           count(*) FILTER (NOT in_sales) AS promo_rows,
           ltrim(regexp_replace(translate(trim(code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                          'abcdefghijklmnopqrstuvwxyz'), '\.0$', ''), '0')
               AS plain_code
    FROM (SELECT sku AS code, true AS in_sales FROM weekly_sales
          UNION ALL SELECT ean, false FROM weekly_promos)
    WHERE code IS NOT NULL
    GROUP BY code
)
SELECT code, plain_code,
       first_value(code) OVER (PARTITION BY plain_code ORDER BY sales_rows DESC, code) AS main_code,
       sales_rows, promo_rows
FROM codes
QUALIFY count(*) OVER (PARTITION BY plain_code) > 1

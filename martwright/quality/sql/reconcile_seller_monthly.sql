SELECT year_month, seller_key,
    CASE sum(side) WHEN 1 THEN 'missing' WHEN -1 THEN 'vanished' ELSE 'restated' END AS issue,
    sum(side * orders_cnt)::BIGINT AS orders_diff, sum(side * items_cnt)::BIGINT AS items_diff,
    round(sum(side * ifnull(freight_sum, 0)), 2) AS freight_diff, round(sum(side * ifnull(gmv_sum, 0)), 2) AS gmv_diff
FROM (SELECT 1 AS side, * FROM {agg_seller_monthly} UNION ALL SELECT -1, * FROM {agg_seller_monthly@2018-09-01})
WHERE year_month <= 201808
GROUP BY year_month, seller_key
HAVING issue <> 'restated' OR orders_diff <> 0 OR items_diff <> 0 OR abs(freight_diff) > 0.015 OR abs(gmv_diff) > 0.015

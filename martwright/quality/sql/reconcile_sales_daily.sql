SELECT order_purchase_date_key, CASE sum(side) WHEN 1 THEN 'missing' WHEN -1 THEN 'vanished' ELSE 'stale' END AS issue,
    sum(side * orders_cnt)::BIGINT AS orders_diff, sum(side * items_cnt)::BIGINT AS items_diff,
    sum(side * ifnull(delivered_orders_cnt, 0))::BIGINT AS delivered_diff,
    round(sum(side * ifnull(gmv_sum, 0)), 2) AS gmv_diff
FROM (
    SELECT 1 AS side, * FROM {agg_sales_daily@2018-10-01}
    UNION ALL BY NAME SELECT -1 AS side, * FROM {agg_sales_daily_incremental}
)
WHERE order_purchase_date_key IS NOT NULL
GROUP BY order_purchase_date_key
HAVING issue <> 'stale' OR orders_diff <> 0 OR items_diff <> 0 OR delivered_diff <> 0 OR abs(gmv_diff) > 0.015

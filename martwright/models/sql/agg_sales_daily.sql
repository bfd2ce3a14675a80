SELECT sold.*, gmv_sum / orders_cnt AS avg_order_value, gmv_sum / items_cnt AS avg_item_value,
    delivered AS delivered_orders_cnt, on_time AS on_time_orders_cnt, on_time / nullif(delivered, 0) AS on_time_rate,
    placed AS orders_in_fact_cnt
FROM (
    SELECT order_purchase_date_key, count(DISTINCT order_id) AS orders_cnt, count(*) AS items_cnt,
        sum(item_price)::DOUBLE AS items_price_sum, sum(item_freight)::DOUBLE AS freight_sum,
        sum(item_gmv)::DOUBLE AS gmv_sum
    FROM {exact_order_items} GROUP BY ALL
) AS sold
LEFT JOIN (
    SELECT order_purchase_date_key AS day_key, count(*) AS placed, count(*) FILTER (is_delivered) AS delivered,
        count(*) FILTER (is_delivered_on_time) AS on_time
    FROM {fact_orders} GROUP BY ALL
) ON day_key = order_purchase_date_key

SELECT year, quarter, customer_state, count(DISTINCT order_id) AS orders_cnt,
    count(DISTINCT customer_unique_id) AS buyers_cnt, count(*) AS items_cnt, sum(item_gmv)::DOUBLE AS gmv_sum,
    sum(item_freight)::DOUBLE AS freight_sum, gmv_sum / orders_cnt AS avg_order_value
FROM {wide_items} WHERE year IS NOT NULL
GROUP BY 1, 2, 3

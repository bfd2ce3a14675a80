SELECT week_start_date, seller_state, count(DISTINCT seller_key) AS sellers_cnt, count(DISTINCT order_id) AS orders_cnt,
    count(*) AS items_cnt, sum(item_gmv)::DOUBLE AS gmv_sum, count(*) FILTER (is_weekend) / count(*) AS weekend_share
FROM {wide_items} WHERE year IS NOT NULL
GROUP BY ALL

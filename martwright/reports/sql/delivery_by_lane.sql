SELECT seller_state, customer_state, count(*) AS orders_cnt, count(*) FILTER (is_delivered) AS delivered_orders_cnt,
    count(*) FILTER (is_delivered_on_time) AS on_time_orders_cnt,
    on_time_orders_cnt / nullif(delivered_orders_cnt, 0) AS on_time_rate, avg(delivery_days) AS avg_delivery_days,
    avg(-delivery_delay_days) FILTER (delivery_delay_days < 0) AS avg_days_late
FROM (SELECT DISTINCT seller_state, customer_state, order_id FROM {wide_items}) JOIN {fact_orders} USING (order_id)
GROUP BY 1, 2

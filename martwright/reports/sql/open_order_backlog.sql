SELECT date_day, customer_state, count(*) AS open_cnt,
    count(*) FILTER (order_estimated_delivery_date_key < date_key) AS overdue_cnt
FROM {fact_orders}
LEFT JOIN {dim_customers} USING (customer_key)
JOIN {dim_date}
    ON date_key >= order_purchase_date_key AND date_key < ifnull(order_delivered_customer_date_key, 99999999)
WHERE date_key <= 20180930 AND order_id IS NOT NULL AND ifnull(order_status, '') NOT IN ('canceled', 'unavailable')
GROUP BY ALL

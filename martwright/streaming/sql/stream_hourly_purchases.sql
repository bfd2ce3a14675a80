SELECT date_trunc('hour', order_purchase_ts) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(DISTINCT order_id) AS orders_cnt, min(order_purchase_ts) AS first_purchase_ts,
    max(order_purchase_ts) AS last_purchase_ts
FROM {stg_orders}
WHERE order_id IS NOT NULL AND order_purchase_ts IS NOT NULL
GROUP BY window_start

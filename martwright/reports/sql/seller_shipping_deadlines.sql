SELECT seller_id, count(*) AS shipments_cnt, count(delay) AS measured_cnt, count(*) FILTER (delay > 0) AS late_cnt,
    late_cnt / nullif(measured_cnt, 0) AS late_rate, avg(delay) FILTER (delay > 0) / 3600e6 AS avg_hours_late
FROM (
    SELECT seller_id, order_id, epoch_us(min(order_delivered_carrier_ts)) - epoch_us(min(shipping_limit_ts)) AS delay
    FROM {int_order_items_latest} JOIN {int_orders_latest} USING (order_id)
    WHERE seller_id IS NOT NULL GROUP BY ALL
)
GROUP BY seller_id

SELECT customer_unique_id, count(*) AS orders_cnt, sum(order_items_qty)::BIGINT AS items_cnt,
    round(sum(order_gmv), 2) AS gmv_sum, min(order_purchase_dt) AS first_purchase_date,
    max(order_purchase_dt) AS last_purchase_date, DATE '2018-10-01' - last_purchase_date AS recency_days,
    (last_purchase_date - first_purchase_date) / nullif(orders_cnt - 1, 0) AS avg_days_between
FROM {agg_orders} JOIN {dim_customers} USING (customer_key) JOIN {int_orders_latest} USING (order_id)
WHERE order_purchase_dt IS NOT NULL AND customer_unique_id IS NOT NULL
GROUP BY customer_unique_id

SELECT order_id, md5(coalesce(customer_id, {null_id_token})) AS customer_key,
    strftime(order_purchase_ts::DATE, '%Y%m%d')::BIGINT AS order_purchase_date_key,
    strftime(order_approved_ts::DATE, '%Y%m%d')::BIGINT AS order_approved_date_key,
    strftime(order_delivered_customer_ts::DATE, '%Y%m%d')::BIGINT AS order_delivered_customer_date_key,
    strftime(order_estimated_delivery_ts::DATE, '%Y%m%d')::BIGINT AS order_estimated_delivery_date_key,
    order_status, order_delivered_customer_ts IS NOT NULL AS is_delivered,
    order_delivered_customer_ts::DATE - order_purchase_dt AS delivery_days,
    order_estimated_delivery_ts::DATE - order_delivered_customer_ts::DATE AS delivery_delay_days,
    order_estimated_delivery_ts::DATE >= order_delivered_customer_ts::DATE AS is_delivered_on_time
FROM {int_orders_latest}

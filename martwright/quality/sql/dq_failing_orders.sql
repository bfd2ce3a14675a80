SELECT order_id, order_status, order_purchase_date_key, array_to_string(failed, ',') AS failed_checks,
    len(failed) AS failed_cnt
FROM (
    SELECT *, list_sort(list_distinct([
        if(order_id IS NULL, 'not_null:order_id', NULL),
        if(order_purchase_date_key IS NULL, 'not_null:order_purchase_date_key', NULL),
        if(delivery_days < 0, 'accepted_range:delivery_days', NULL),
        if(order_status NOT IN {valid_statuses}, 'accepted_values:order_status', NULL),
        if(customer_key NOT IN (SELECT customer_key FROM {dim_customers}), 'relationships:customer_key', NULL),
        if(order_purchase_date_key NOT BETWEEN 20160101 AND 20201231, 'relationships:order_purchase_date_key', NULL),
        if(order_approved_date_key NOT BETWEEN 20160101 AND 20201231, 'relationships:order_approved_date_key', NULL),
        if(order_delivered_customer_date_key NOT BETWEEN 20160101 AND 20201231,
            'relationships:order_delivered_customer_date_key', NULL),
        if(order_estimated_delivery_date_key NOT BETWEEN 20160101 AND 20201231,
            'relationships:order_estimated_delivery_date_key', NULL)
    ])) AS failed
    FROM {fact_orders}
)
WHERE len(failed) > 0

SELECT *, count(*) AS row_cnt
FROM (
    SELECT 'stg_orders' AS model, 'order_status' AS column_name, order_status AS rejected_value, 'error' AS severity
    FROM {stg_orders}
    UNION ALL SELECT 'fact_orders', 'order_status', order_status, 'error' FROM {fact_orders}
    UNION ALL SELECT 'agg_orders', 'order_status', order_status, 'error' FROM {agg_orders}
    UNION ALL SELECT 'stg_sellers', 'seller_state', seller_state, 'warn' FROM {stg_sellers}
    UNION ALL SELECT 'dim_sellers', 'seller_state', seller_state, 'warn' FROM {dim_sellers}
    UNION ALL SELECT 'dim_customers', 'customer_state', customer_state, 'warn' FROM {dim_customers}
)
WHERE if(column_name = 'order_status', rejected_value NOT IN {valid_statuses}, rejected_value NOT IN {valid_states})
GROUP BY ALL

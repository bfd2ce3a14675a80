-- `rule` holds the bounds, the name of the value list, or the parent model.
SELECT model, check_type, unnest(string_split(columns, ' ')) AS column_name, rule, severity
FROM (
    SELECT unnest(string_split(models, ' ')) AS model, *
    FROM (VALUES
        ('stg_customers', 'unique_combination', 'customer_id,load_date', NULL, 'error'),
        ('stg_order_items', 'unique_combination', 'order_id,order_item_id,load_date', NULL, 'error'),
        ('stg_orders', 'unique_combination', 'order_id,load_date', NULL, 'error'),
        ('stg_products', 'unique_combination', 'product_id,load_date', NULL, 'error'),
        ('stg_sellers', 'unique_combination', 'seller_id,load_date', NULL, 'error'),
        ('int_customers_latest', 'unique_combination', 'customer_id', NULL, 'error'),
        ('int_order_items_latest fact_order_items', 'unique_combination', 'order_id,order_item_id', NULL, 'error'),
        ('int_orders_latest fact_orders', 'unique_combination', 'order_id', NULL, 'error'),
        ('int_products_latest', 'unique_combination', 'product_id', NULL, 'error'),
        ('int_sellers_latest', 'unique_combination', 'seller_id', NULL, 'error'),
        ('dim_date', 'unique_combination', 'date_key', NULL, 'error'),
        ('agg_seller_monthly', 'unique_combination', 'seller_key,year_month', NULL, 'error'),
        ('dim_customers', 'unique', 'customer_key customer_id', NULL, 'error'),
        ('dim_products', 'unique', 'product_key product_id', NULL, 'error'),
        ('dim_sellers', 'unique', 'seller_key seller_id', NULL, 'error'),
        ('agg_orders', 'unique', 'order_id', NULL, 'error'),
        ('agg_sales_daily', 'unique', 'order_purchase_date_key', NULL, 'error'),
        ('stg_customers int_customers_latest', 'not_null',
            'customer_id customer_unique_id load_date ingestion_ts', NULL, 'error'),
        ('stg_order_items int_order_items_latest', 'not_null',
            'order_id order_item_id product_id seller_id load_date ingestion_ts', NULL, 'error'),
        ('stg_orders int_orders_latest', 'not_null', 'order_id load_date ingestion_ts', NULL, 'error'),
        ('stg_orders', 'not_null', 'customer_id order_purchase_ts order_purchase_dt', NULL, 'error'),
        ('stg_products int_products_latest', 'not_null', 'product_id load_date ingestion_ts', NULL, 'error'),
        ('stg_sellers int_sellers_latest', 'not_null', 'seller_id load_date ingestion_ts', NULL, 'error'),
        ('dim_customers', 'not_null', 'customer_key customer_id customer_unique_id', NULL, 'error'),
        ('dim_products', 'not_null', 'product_key product_id', NULL, 'error'),
        ('dim_sellers', 'not_null', 'seller_key seller_id', NULL, 'error'),
        ('dim_date', 'not_null', 'date_key date_day is_weekend', NULL, 'error'),
        ('fact_order_items', 'not_null',
            'order_id order_item_id product_key seller_key customer_key order_purchase_date_key item_qty',
            NULL, 'error'),
        ('fact_orders agg_orders', 'not_null',
            'order_id customer_key order_purchase_date_key is_delivered', NULL, 'error'),
        ('agg_sales_daily agg_seller_monthly', 'not_null',
            'orders_cnt items_cnt items_price_sum freight_sum gmv_sum', NULL, 'error'),
        ('agg_sales_daily', 'not_null', 'order_purchase_date_key', NULL, 'error'),
        ('agg_seller_monthly', 'not_null', 'year_month year month seller_key', NULL, 'error'),
        ('stg_orders fact_orders agg_orders', 'accepted_values', 'order_status', 'statuses', 'error'),
        ('stg_sellers dim_sellers', 'accepted_values', 'seller_state', 'states', 'warn'),
        ('dim_customers', 'accepted_values', 'customer_state', 'states', 'warn'),
        ('stg_products int_products_latest dim_products', 'accepted_range',
            'product_photos_qty product_weight_g product_length_cm product_height_cm product_width_cm',
            '0 inf', 'error'),
        ('dim_date', 'accepted_range', 'quarter', '1 4', 'error'),
        ('dim_date agg_seller_monthly', 'accepted_range', 'month', '1 12', 'error'),
        ('dim_date', 'accepted_range', 'day_of_week', '1 7', 'error'),
        ('fact_order_items', 'accepted_range', 'item_qty', '1 1', 'error'),
        ('fact_order_items', 'accepted_range', 'item_price item_freight', '0 inf', 'error'),
        ('fact_orders agg_orders', 'accepted_range', 'delivery_days', '0 inf', 'error'),
        ('agg_orders', 'accepted_range', 'order_items_qty order_freight order_gmv', '0 inf', 'error'),
        ('agg_sales_daily agg_seller_monthly', 'accepted_range',
            'orders_cnt items_cnt items_price_sum freight_sum gmv_sum avg_order_value avg_item_value '
            || 'delivered_orders_cnt on_time_orders_cnt', '0 inf', 'error'),
        ('agg_sales_daily agg_seller_monthly', 'accepted_range', 'on_time_rate', '0 1', 'error'),
        ('agg_sales_daily', 'accepted_range', 'orders_in_fact_cnt', '0 inf', 'error'),
        ('int_order_items_latest', 'relationships', 'order_id', 'int_orders_latest', 'warn'),
        ('int_order_items_latest', 'relationships', 'product_id', 'int_products_latest', 'warn'),
        ('int_order_items_latest', 'relationships', 'seller_id', 'int_sellers_latest', 'warn'),
        ('int_orders_latest', 'relationships', 'customer_id', 'int_customers_latest', 'warn'),
        ('fact_order_items', 'relationships', 'product_key', 'dim_products', 'error'),
        ('fact_order_items agg_seller_monthly', 'relationships', 'seller_key', 'dim_sellers', 'error'),
        ('fact_order_items fact_orders agg_orders', 'relationships', 'customer_key', 'dim_customers', 'error'),
        ('fact_order_items fact_orders agg_orders agg_sales_daily', 'relationships',
            'order_purchase_date_key', 'dim_date', 'error'),
        ('fact_order_items', 'relationships', 'shipping_limit_date_key', 'dim_date', 'error'),
        ('fact_orders', 'relationships',
            'order_approved_date_key order_delivered_customer_date_key order_estimated_delivery_date_key',
            'dim_date', 'error'),
        ('agg_orders', 'reconcile', 'order_gmv order_freight order_items_qty', NULL, 'error')
    ) AS checks (models, check_type, columns, rule, severity)
)

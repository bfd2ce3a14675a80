SELECT relation_name, row_cnt, column_cnt::BIGINT AS column_cnt, last_load_date, NULL::DOUBLE AS gmv_sum
FROM (
    SELECT 'raw_customers', count(*), 9, max(load_date) FROM raw_customers
    UNION ALL SELECT 'raw_geolocation', count(*), 9, max(load_date) FROM raw_geolocation
    UNION ALL SELECT 'raw_order_items', count(*), 11, max(load_date) FROM raw_order_items
    UNION ALL SELECT 'raw_order_payments', count(*), 9, max(load_date) FROM raw_order_payments
    UNION ALL SELECT 'raw_order_reviews', count(*), 10, max(load_date) FROM raw_order_reviews
    UNION ALL SELECT 'raw_orders', count(*), 12, max(load_date) FROM raw_orders
    UNION ALL SELECT 'raw_products', count(*), 13, max(load_date) FROM raw_products
    UNION ALL SELECT 'raw_sellers', count(*), 8, max(load_date) FROM raw_sellers
    UNION ALL SELECT 'raw_product_category_name_translation', count(*), 6, max(load_date) FROM raw_product_category_name_translation
    UNION ALL SELECT 'stg_customers', count(*), 9, max(load_date) FROM {stg_customers}
    UNION ALL SELECT 'stg_order_items', count(*), 12, max(load_date) FROM {stg_order_items}
    UNION ALL SELECT 'stg_orders', count(*), 13, max(load_date) FROM {stg_orders}
    UNION ALL SELECT 'stg_products', count(*), 13, max(load_date) FROM {stg_products}
    UNION ALL SELECT 'stg_sellers', count(*), 8, max(load_date) FROM {stg_sellers}
    UNION ALL SELECT 'int_customers_latest', count(*), 9, max(load_date) FROM {int_customers_latest}
    UNION ALL SELECT 'int_order_items_latest', count(*), 12, max(load_date) FROM {int_order_items_latest}
    UNION ALL SELECT 'int_orders_latest', count(*), 13, max(load_date) FROM {int_orders_latest}
    UNION ALL SELECT 'int_products_latest', count(*), 13, max(load_date) FROM {int_products_latest}
    UNION ALL SELECT 'int_sellers_latest', count(*), 8, max(load_date) FROM {int_sellers_latest}
) AS totals (relation_name, row_cnt, column_cnt, last_load_date)

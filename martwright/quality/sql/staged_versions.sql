-- The rows of the five staging models in one shape, with the non-lineage values as one comparable text.
SELECT 'stg_customers' AS model, customer_id AS key_id, NULL::BIGINT AS order_item_id, load_date,
    row_number() OVER (ORDER BY ingestion_ts, source_file, customer_unique_id NULLS FIRST,
        customer_zip_code_prefix NULLS FIRST, customer_city NULLS FIRST, customer_state NULLS FIRST) AS precedence,
    row(*COLUMNS('^customer_'))::VARCHAR AS content
FROM {stg_customers}
UNION ALL
SELECT 'stg_order_items', order_id, order_item_id, load_date,
    row_number() OVER (ORDER BY ingestion_ts, source_file, product_id NULLS FIRST, seller_id NULLS FIRST,
        shipping_limit_ts NULLS FIRST, price NULLS FIRST, freight_value NULLS FIRST),
    row(product_id, seller_id, shipping_limit_ts, price, freight_value)::VARCHAR
FROM {stg_order_items}
UNION ALL
SELECT 'stg_orders', order_id, NULL, load_date,
    row_number() OVER (ORDER BY ingestion_ts, source_file, customer_id NULLS FIRST, order_status NULLS FIRST,
        order_purchase_ts NULLS FIRST, order_approved_ts NULLS FIRST, order_delivered_carrier_ts NULLS FIRST,
        order_delivered_customer_ts NULLS FIRST, order_estimated_delivery_ts NULLS FIRST),
    row(*COLUMNS('^order_|^customer_'))::VARCHAR
FROM {stg_orders}
UNION ALL
SELECT 'stg_products', product_id, NULL, load_date,
    row_number() OVER (ORDER BY ingestion_ts, source_file, product_category_name NULLS FIRST,
        product_name_length NULLS FIRST, product_description_length NULLS FIRST, product_photos_qty NULLS FIRST,
        product_weight_g NULLS FIRST, product_length_cm NULLS FIRST, product_height_cm NULLS FIRST,
        product_width_cm NULLS FIRST),
    row(*COLUMNS('^product_'))::VARCHAR
FROM {stg_products}
UNION ALL
SELECT 'stg_sellers', seller_id, NULL, load_date,
    row_number() OVER (ORDER BY ingestion_ts, source_file, seller_zip_code_prefix NULLS FIRST,
        seller_city NULLS FIRST, seller_state NULLS FIRST),
    row(*COLUMNS('^seller_'))::VARCHAR
FROM {stg_sellers}

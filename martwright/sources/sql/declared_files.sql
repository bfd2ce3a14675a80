-- One letter per column: string, whole number, money, double or timestamp.
SELECT load_no, source_name, source_name || '.csv' AS file_name, types, string_split(names, ' ') AS names
FROM (VALUES
    (1, 'customers', 'sssss', 'customer_id customer_unique_id customer_zip_code_prefix customer_city customer_state'),
    (2, 'geolocation', 'sddss',
        'geolocation_zip_code_prefix geolocation_lat geolocation_lng geolocation_city geolocation_state'),
    (3, 'order_items', 'swsstmm',
        'order_id order_item_id product_id seller_id shipping_limit_date price freight_value'),
    (4, 'order_payments', 'swswm', 'order_id payment_sequential payment_type payment_installments payment_value'),
    (5, 'order_reviews', 'sswsst', 'review_id order_id review_score review_title review_message review_created_ts'),
    (6, 'orders', 'ssssssss', 'order_id customer_id order_status order_purchase_timestamp order_approved_at '
        || 'order_delivered_carrier_date order_delivered_customer_date order_estimated_delivery_date'),
    (7, 'products', 'sswwwwwww', 'product_id product_category_name product_name_lenght product_description_lenght '
        || 'product_photos_qty product_weight_g product_length_cm product_height_cm product_width_cm'),
    (8, 'sellers', 'ssss', 'seller_id seller_zip_code_prefix seller_city seller_state'),
    (9, 'product_category_name_translation', 'ss', 'product_category_name product_category_name_english')
) AS sources (load_no, source_name, types, names)

-- The item fact with the attributes of all its dimensions. The calendar's are null for a day outside it.
SELECT i.*, product_id, product_category_name, customer_unique_id, customer_state, customer_zip_code_prefix,
    seller_state, seller_zip_code_prefix, year, quarter, week_start_date, is_weekend
FROM {exact_order_items} AS i
LEFT JOIN {dim_products} USING (product_key)
LEFT JOIN {dim_customers} USING (customer_key)
LEFT JOIN {dim_sellers} USING (seller_key)
LEFT JOIN {dim_date} ON date_key = order_purchase_date_key

SELECT 'raw_customers' AS table_name, max(ingestion_ts) AS max_loaded_at FROM raw_customers
UNION ALL SELECT 'raw_order_items', max(ingestion_ts) FROM raw_order_items
UNION ALL SELECT 'raw_order_payments', max(ingestion_ts) FROM raw_order_payments
UNION ALL SELECT 'raw_order_reviews', max(ingestion_ts) FROM raw_order_reviews
UNION ALL SELECT 'raw_orders', max(ingestion_ts) FROM raw_orders
UNION ALL SELECT 'raw_products', max(ingestion_ts) FROM raw_products
UNION ALL SELECT 'raw_sellers', max(ingestion_ts) FROM raw_sellers

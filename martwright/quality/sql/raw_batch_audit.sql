WITH loads AS (
    SELECT table_name, load_date, source_file, count(*) AS row_cnt, count(*) - count(DISTINCT r) AS repeated_cnt,
        max(ingestion_ts) AS last_ingestion_ts
    FROM (
        SELECT 'raw_customers' AS table_name, * FROM raw_customers
        UNION ALL BY NAME SELECT 'raw_geolocation' AS table_name, * FROM raw_geolocation
        UNION ALL BY NAME SELECT 'raw_order_items' AS table_name, * FROM raw_order_items
        UNION ALL BY NAME SELECT 'raw_order_payments' AS table_name, * FROM raw_order_payments
        UNION ALL BY NAME SELECT 'raw_order_reviews' AS table_name, * FROM raw_order_reviews
        UNION ALL BY NAME SELECT 'raw_orders' AS table_name, * FROM raw_orders
        UNION ALL BY NAME SELECT 'raw_products' AS table_name, * FROM raw_products
        UNION ALL BY NAME SELECT 'raw_sellers' AS table_name, * FROM raw_sellers
        UNION ALL BY NAME
        SELECT 'raw_product_category_name_translation' AS table_name, * FROM raw_product_category_name_translation
    ) AS r
    GROUP BY ALL
)
SELECT *, last_ingestion_ts::DATE > load_date AS loaded_late,
    load_date - (SELECT max(load_date) FROM loads WHERE table_name = l.table_name AND load_date < l.load_date)
        AS days_since_previous
FROM loads AS l

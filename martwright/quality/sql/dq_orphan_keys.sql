WITH items AS {int_order_items_latest}
SELECT model, column_name, missing_id, count(*) AS row_cnt, min(load_date) AS first_load_date,
    max(load_date) AS last_load_date
FROM (
    SELECT 'int_order_items_latest' AS model, 'order_id' AS column_name, order_id AS missing_id, load_date
    FROM items ANTI JOIN {int_orders_latest} USING (order_id)
    UNION ALL SELECT 'int_order_items_latest', 'product_id', product_id, load_date
    FROM items ANTI JOIN {int_products_latest} USING (product_id)
    UNION ALL SELECT 'int_order_items_latest', 'seller_id', seller_id, load_date
    FROM items ANTI JOIN {int_sellers_latest} USING (seller_id)
    UNION ALL SELECT 'int_orders_latest', 'customer_id', customer_id, load_date
    FROM {int_orders_latest} ANTI JOIN {int_customers_latest} USING (customer_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL

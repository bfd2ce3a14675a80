SELECT order_id, customer_unique_id AS buyer, date_day
FROM {fact_orders} JOIN {dim_customers} USING (customer_key) JOIN {dim_date} ON date_key = order_purchase_date_key
WHERE order_id IS NOT NULL AND customer_unique_id IS NOT NULL

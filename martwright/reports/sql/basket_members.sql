SELECT DISTINCT order_id, product_id FROM {int_order_items_latest} WHERE order_id IS NOT NULL AND product_id IS NOT NULL

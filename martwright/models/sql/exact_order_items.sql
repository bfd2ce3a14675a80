-- The item fact with its money still decimal.
SELECT order_id, order_item_id,
    md5(coalesce(product_id, {null_id_token})) AS product_key, md5(coalesce(seller_id, {null_id_token})) AS seller_key,
    customer_key, order_purchase_date_key, strftime(shipping_limit_dt, '%Y%m%d')::BIGINT AS shipping_limit_date_key,
    1::BIGINT AS item_qty, price AS item_price, freight_value AS item_freight,
    price::DECIMAL(19, 2) + freight_value AS item_gmv
FROM {int_order_items_latest} JOIN {fact_orders} USING (order_id)

SELECT order_id, order_item_id, item_gmv, array_to_string(failed, ',') AS failed_checks, len(failed) AS failed_cnt
FROM (
    SELECT *, list_sort(list_distinct([
        if(order_item_id IS NULL, 'not_null:order_item_id', NULL),
        if(order_purchase_date_key IS NULL, 'not_null:order_purchase_date_key', NULL),
        if(item_price < 0, 'accepted_range:item_price', NULL),
        if(item_freight < 0, 'accepted_range:item_freight', NULL),
        if(product_key NOT IN (SELECT product_key FROM {dim_products}), 'relationships:product_key', NULL),
        if(seller_key NOT IN (SELECT seller_key FROM {dim_sellers}), 'relationships:seller_key', NULL),
        if(customer_key NOT IN (SELECT customer_key FROM {dim_customers}), 'relationships:customer_key', NULL),
        if(order_purchase_date_key NOT BETWEEN 20160101 AND 20201231, 'relationships:order_purchase_date_key', NULL),
        if(shipping_limit_date_key NOT BETWEEN 20160101 AND 20201231, 'relationships:shipping_limit_date_key', NULL)
    ])) AS failed
    FROM {fact_order_items}
)
WHERE len(failed) > 0

SELECT o.*, count(item_qty) > 0 AS order_has_items, count(item_qty) AS order_items_qty,
    ifnull(sum(item_price), 0)::DOUBLE AS order_items_price, ifnull(sum(item_freight), 0)::DOUBLE AS order_freight,
    ifnull(sum(item_gmv), 0)::DOUBLE AS order_gmv,
    ifnull(sum(item_gmv), 0)::DOUBLE / nullif(count(item_qty), 0) AS avg_gmv_per_item
FROM {fact_orders} AS o LEFT JOIN {exact_order_items} AS i ON i.order_id = o.order_id
GROUP BY ALL

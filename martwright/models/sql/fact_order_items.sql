SELECT * REPLACE (item_price::DOUBLE AS item_price, item_freight::DOUBLE AS item_freight, item_gmv::DOUBLE AS item_gmv)
FROM {exact_order_items}

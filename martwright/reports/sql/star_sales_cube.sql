SELECT grouping(year, customer_state, product_category_name) AS total_level,
    year, customer_state, product_category_name,
    count(DISTINCT order_id) AS orders_cnt, count(*) AS items_cnt, sum(item_gmv)::DOUBLE AS gmv_sum
FROM (SELECT * REPLACE (order_purchase_date_key // 10000 AS year) FROM {wide_items})
GROUP BY CUBE (year, customer_state, product_category_name)
HAVING count(*) > 0

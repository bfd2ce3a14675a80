SELECT product_category_name,
    row_number() OVER (PARTITION BY product_category_name ORDER BY sum(item_gmv) DESC, product_key) AS rank_no,
    product_key, product_id, count(DISTINCT order_id) AS orders_cnt, count(*) AS items_cnt,
    sum(item_gmv)::DOUBLE AS gmv_sum
FROM {wide_items}
GROUP BY product_category_name, product_key, product_id HAVING gmv_sum IS NOT NULL
QUALIFY rank_no <= 10

WITH versions AS (
    SELECT DISTINCT ON (product_id, load_date) *, strftime(load_date, '%Y%m%d')::BIGINT AS load_key
    FROM {stg_products}
    ORDER BY ingestion_ts DESC, source_file DESC, product_category_name DESC NULLS LAST
), sold AS (
    SELECT order_id, order_item_id, order_purchase_date_key, item_gmv, max(load_key) AS newest,
        any_value(product_id) AS id,
        ifnull(max(load_key) FILTER (load_key <= order_purchase_date_key), min(load_key)) AS at_purchase
    FROM {exact_order_items} LEFT JOIN versions ON md5(product_id) = product_key
    WHERE order_purchase_date_key IS NOT NULL GROUP BY ALL
)
SELECT order_purchase_date_key // 100 AS year_month, was.product_category_name, count(*) AS items_cnt,
    sum(item_gmv)::DOUBLE AS gmv_sum,
    count(*) FILTER (was.product_category_name IS DISTINCT FROM now.product_category_name) AS moved_items_cnt
FROM sold
LEFT JOIN versions AS was ON was.product_id = id AND was.load_key = at_purchase
LEFT JOIN versions AS now ON now.product_id = id AND now.load_key = newest
GROUP BY ALL

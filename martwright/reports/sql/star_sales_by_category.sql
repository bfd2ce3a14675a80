WITH names AS (
    SELECT DISTINCT ON (category)
        lower(regexp_replace(product_category_name, {outer_white_space}, '', 'g')) AS category,
        product_category_name_english AS category_english
    FROM raw_product_category_name_translation
    ORDER BY load_date DESC, ingestion_ts DESC, source_file DESC, category_english DESC NULLS LAST
)
SELECT product_category_name, category_english, count(DISTINCT order_id) AS orders_cnt,
    count(DISTINCT product_key) AS products_cnt, count(DISTINCT seller_key) AS sellers_cnt, count(*) AS items_cnt,
    sum(item_gmv)::DOUBLE AS gmv_sum, gmv_sum / nullif(sum(sum(item_gmv)) OVER (), 0)::DOUBLE AS gmv_share
FROM {wide_items} LEFT JOIN names ON category = product_category_name
GROUP BY 1, 2

SELECT *, if(null_id_cnt + negative_cnt + duplicate_key_cnt > 0, 'error', 'pass') AS status
FROM (
    SELECT load_date, count(*) AS row_cnt,
        count(*) - count(order_id || order_item_id || product_id || seller_id) AS null_id_cnt,
        count(*) FILTER (price < 0 OR freight_value < 0) AS negative_cnt,
        count(*) FILTER (copy_no = 2) AS duplicate_key_cnt
    FROM (SELECT *, row_number() OVER (PARTITION BY load_date, order_id, order_item_id) AS copy_no FROM raw_order_items)
    GROUP BY ALL
)

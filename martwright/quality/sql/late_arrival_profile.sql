SELECT kind, lag_days, count(*) AS keys_cnt, max(share) AS cumulative_share
FROM (
    SELECT kind, day - order_purchase_dt AS lag_days,
        cume_dist() OVER (PARTITION BY kind ORDER BY day - order_purchase_dt) AS share
    FROM (
        SELECT 'order_first' AS kind, order_id, min(load_date) AS day FROM raw_orders GROUP BY order_id
        UNION ALL SELECT 'order_last', order_id, max(load_date) FROM raw_orders GROUP BY order_id
        UNION ALL SELECT 'item_first', order_id, min(load_date) FROM raw_order_items GROUP BY order_id, order_item_id
        UNION ALL SELECT 'item_last', order_id, max(load_date) FROM raw_order_items GROUP BY order_id, order_item_id
    )
    JOIN {int_orders_latest} USING (order_id)
    WHERE order_purchase_dt IS NOT NULL
)
GROUP BY ALL

SELECT o.*, rows_seen
FROM {int_orders_latest} AS o
JOIN (SELECT order_id, count(*) AS rows_seen FROM raw_orders GROUP BY ALL) AS seen
    ON seen.order_id IS NOT DISTINCT FROM o.order_id

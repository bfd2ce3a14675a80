SELECT f.*,
    (SELECT min(run_date) FROM {catch_up_runs} WHERE run_date >= greatest(o.load_date, i.load_date)) AS merged_on
FROM {fact_order_items@2018-10-01} AS f
JOIN {int_orders_latest@2018-10-01} AS o ON o.order_id = f.order_id
JOIN {int_order_items_latest@2018-10-01} AS i
    ON i.order_id = f.order_id AND i.order_item_id IS NOT DISTINCT FROM f.order_item_id

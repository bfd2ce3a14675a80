WITH mentions AS (
    SELECT order_id, load_date FROM {stg_orders@2018-10-01}
    UNION ALL SELECT order_id, load_date FROM {stg_order_items@2018-10-01}
)
SELECT a.*, (SELECT min(run_date) FROM {catch_up_runs} WHERE run_date >= last_batch) AS merged_on
FROM {agg_orders@2018-10-01} AS a
JOIN (SELECT order_id, max(load_date) AS last_batch FROM mentions GROUP BY ALL) AS m
    ON m.order_id IS NOT DISTINCT FROM a.order_id

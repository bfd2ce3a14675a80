SELECT f.*, (SELECT min(run_date) FROM {catch_up_runs} WHERE run_date >= last_batch) AS merged_on
FROM {fact_orders@2018-10-01} AS f
JOIN (SELECT order_id, max(load_date) AS last_batch FROM {stg_orders@2018-10-01} GROUP BY ALL) AS o
    ON o.order_id IS NOT DISTINCT FROM f.order_id

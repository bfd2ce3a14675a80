SELECT * FROM (
    SELECT order_id,
        CASE WHEN order_gmv IS NULL THEN 'no_order' WHEN payments_cnt = 0 AND order_gmv > 0.01 THEN 'unpaid'
            WHEN paid - due > 0.01 THEN 'overpaid' WHEN paid - due < -0.01 THEN 'underpaid' END AS issue,
        payments_cnt, paid::DOUBLE AS paid_sum, order_gmv, (paid - due)::DOUBLE AS diff
    FROM (
        SELECT order_id, order_gmv, order_gmv::DECIMAL(30, 2) AS due, count(load_date) AS payments_cnt,
            ifnull(sum(payment_value), 0) AS paid
        FROM {agg_orders} FULL JOIN {current_payments} USING (order_id)
        WHERE order_id IS NOT NULL GROUP BY ALL
    )
)
WHERE issue IS NOT NULL

SELECT year_month, payment_type, count(*) AS payments_cnt, count(DISTINCT order_id) AS orders_cnt,
    sum(payment_value)::DOUBLE AS value_sum,
    value_sum / nullif(sum(sum(payment_value)) OVER (PARTITION BY year_month), 0)::DOUBLE AS value_share,
    avg(payment_installments) FILTER (payment_installments >= 1) AS avg_installments
FROM (
    SELECT order_id, order_purchase_date_key // 100 AS year_month, payment_value, payment_installments,
        nullif(lower(regexp_replace(payment_type, {outer_white_space}, '', 'g')), '') AS payment_type
    FROM {current_payments} JOIN {fact_orders} USING (order_id)
    WHERE order_purchase_date_key IS NOT NULL
)
GROUP BY 1, 2

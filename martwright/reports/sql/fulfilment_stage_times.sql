SELECT year_month, stage, count(*) FILTER (hours >= 0) AS orders_cnt, count(*) FILTER (hours < 0) AS negative_cnt,
    quantile_cont(hours, 0.5) FILTER (hours >= 0) AS p50_hours,
    quantile_cont(hours, 0.9) FILTER (hours >= 0) AS p90_hours,
    quantile_cont(hours, 0.99) FILTER (hours >= 0) AS p99_hours
FROM (
    SELECT strftime(order_purchase_dt, '%Y%m')::BIGINT AS year_month,
        unnest(['approval', 'handling', 'transit', 'total']) AS stage,
        (epoch_us(unnest([order_approved_ts, order_delivered_carrier_ts, order_delivered_customer_ts,
            order_delivered_customer_ts]))
        - epoch_us(unnest([order_purchase_ts, order_approved_ts, order_delivered_carrier_ts, order_purchase_ts]))
        ) / 3600e6 AS hours
    FROM {int_orders_latest}
    WHERE order_id IS NOT NULL AND order_purchase_ts IS NOT NULL
)
WHERE hours IS NOT NULL
GROUP BY ALL

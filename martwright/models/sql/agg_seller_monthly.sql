SELECT year_month, year_month // 100 AS year, year_month % 100 AS month, * EXCLUDE (year_month, delivered, on_time),
    gmv_sum / orders_cnt AS avg_order_value, gmv_sum / items_cnt AS avg_item_value,
    if(year_month IS NULL, NULL, delivered) AS delivered_orders_cnt,
    if(year_month IS NULL, NULL, on_time) AS on_time_orders_cnt,
    if(year_month IS NULL, NULL, on_time / nullif(delivered, 0)) AS on_time_rate
FROM (
    SELECT i.order_purchase_date_key // 100 AS year_month, seller_key, count(DISTINCT order_id) AS orders_cnt,
        count(*) AS items_cnt, sum(item_price)::DOUBLE AS items_price_sum, sum(item_freight)::DOUBLE AS freight_sum,
        sum(item_gmv)::DOUBLE AS gmv_sum, count(DISTINCT order_id) FILTER (is_delivered) AS delivered,
        count(DISTINCT order_id) FILTER (is_delivered_on_time) AS on_time
    FROM {exact_order_items} AS i JOIN {fact_orders} USING (order_id)
    GROUP BY ALL
)

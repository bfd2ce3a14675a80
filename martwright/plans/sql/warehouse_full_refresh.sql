SELECT model, row_cnt, column_cnt::BIGINT AS column_cnt, items::BIGINT AS items_cnt, round(gmv, 2) AS gmv_sum,
    delivered::BIGINT AS delivered_cnt
FROM (
    SELECT 'dim_customers', count(*), 10, NULL, NULL, NULL FROM {dim_customers}
    UNION ALL SELECT 'dim_products', count(*), 14, NULL, NULL, NULL FROM {dim_products}
    UNION ALL SELECT 'dim_sellers', count(*), 9, NULL, NULL, NULL FROM {dim_sellers}
    UNION ALL SELECT 'dim_date', count(*), 15, NULL, NULL, NULL FROM {dim_date}
    UNION ALL SELECT 'fact_orders', count(*), 11, NULL, NULL, count(*) FILTER (is_delivered) FROM {fact_orders}
    UNION ALL SELECT 'fact_order_items', count(*), 11, sum(item_qty), sum(item_gmv), NULL FROM {fact_order_items}
    UNION ALL SELECT 'agg_orders', count(*), 17, sum(order_items_qty), sum(order_gmv), count(*) FILTER (is_delivered)
    FROM {agg_orders}
    UNION ALL SELECT 'agg_sales_daily', count(*), 12, sum(items_cnt), sum(gmv_sum), sum(delivered_orders_cnt)
    FROM {agg_sales_daily}
    UNION ALL SELECT 'agg_seller_monthly', count(*), 14, sum(items_cnt), sum(gmv_sum), sum(delivered_orders_cnt)
    FROM {agg_seller_monthly}
) AS totals (model, row_cnt, column_cnt, items, gmv, delivered)

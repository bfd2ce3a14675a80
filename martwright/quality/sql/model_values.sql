-- How often each value, as text, occurs in each column of each model. Checked combinations are extra columns.
WITH records AS (
    SELECT 'stg_customers' AS model, to_json(m) AS record
    FROM (SELECT *, [customer_id, load_date::TEXT] AS "customer_id,load_date" FROM {stg_customers}) AS m
    UNION ALL SELECT 'stg_order_items', to_json(m) FROM (
        SELECT *, [order_id, order_item_id::TEXT, load_date::TEXT] AS "order_id,order_item_id,load_date"
        FROM {stg_order_items}
    ) AS m
    UNION ALL SELECT 'stg_orders', to_json(m)
    FROM (SELECT *, [order_id, load_date::TEXT] AS "order_id,load_date" FROM {stg_orders}) AS m
    UNION ALL SELECT 'stg_products', to_json(m)
    FROM (SELECT *, [product_id, load_date::TEXT] AS "product_id,load_date" FROM {stg_products}) AS m
    UNION ALL SELECT 'stg_sellers', to_json(m)
    FROM (SELECT *, [seller_id, load_date::TEXT] AS "seller_id,load_date" FROM {stg_sellers}) AS m
    UNION ALL SELECT 'int_customers_latest', to_json(m) FROM {int_customers_latest} AS m
    UNION ALL SELECT 'int_order_items_latest', to_json(m)
    FROM (SELECT *, [order_id, order_item_id::TEXT] AS "order_id,order_item_id" FROM {int_order_items_latest}) AS m
    UNION ALL SELECT 'int_orders_latest', to_json(m) FROM {int_orders_latest} AS m
    UNION ALL SELECT 'int_products_latest', to_json(m) FROM {int_products_latest} AS m
    UNION ALL SELECT 'int_sellers_latest', to_json(m) FROM {int_sellers_latest} AS m
    UNION ALL SELECT 'dim_customers', to_json(m) FROM {dim_customers} AS m
    UNION ALL SELECT 'dim_products', to_json(m) FROM {dim_products} AS m
    UNION ALL SELECT 'dim_sellers', to_json(m) FROM {dim_sellers} AS m
    UNION ALL SELECT 'dim_date', to_json(m) FROM {dim_date} AS m
    UNION ALL SELECT 'fact_orders', to_json(m) FROM {fact_orders} AS m
    UNION ALL SELECT 'fact_order_items', to_json(m)
    FROM (SELECT *, [order_id, order_item_id::TEXT] AS "order_id,order_item_id" FROM {fact_order_items}) AS m
    UNION ALL SELECT 'agg_orders', to_json(m) FROM {agg_orders} AS m
    UNION ALL SELECT 'agg_sales_daily', to_json(m) FROM {agg_sales_daily} AS m
    UNION ALL SELECT 'agg_seller_monthly', to_json(m)
    FROM (SELECT *, [seller_key, year_month::TEXT] AS "seller_key,year_month" FROM {agg_seller_monthly}) AS m
)
SELECT model, cell.key AS column_name, cell.value AS value, count(*) AS occurrences
FROM (SELECT model, unnest(map_entries(record::MAP(TEXT, TEXT))) AS cell FROM records)
GROUP BY ALL

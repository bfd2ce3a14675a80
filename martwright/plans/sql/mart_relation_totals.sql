SELECT model AS relation_name, row_cnt, column_cnt, last_load_date, gmv_sum
FROM {warehouse_full_refresh} LEFT JOIN (
    SELECT 'dim_customers' AS model, max(load_date) AS last_load_date FROM {dim_customers}
    UNION ALL SELECT 'dim_products', max(load_date) FROM {dim_products}
    UNION ALL SELECT 'dim_sellers', max(load_date) FROM {dim_sellers}
) USING (model)

SELECT COLUMNS('_id$'), shipping_limit_date AS shipping_limit_ts, shipping_limit_date::DATE AS shipping_limit_dt,
    price, freight_value, load_date, ingestion_ts, source_file, source_uri
FROM raw_order_items

SELECT DISTINCT ON (order_id) * FROM {stg_orders} AS staged
ORDER BY load_date DESC, ingestion_ts DESC, source_file DESC, COLUMNS(*) DESC NULLS LAST

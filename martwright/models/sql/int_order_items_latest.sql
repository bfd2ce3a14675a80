SELECT DISTINCT ON (order_id, order_item_id) * FROM {stg_order_items} AS staged
ORDER BY load_date DESC, ingestion_ts DESC, source_file DESC, COLUMNS(*) DESC NULLS LAST

SELECT DISTINCT ON (product_id) * FROM {stg_products} AS staged
ORDER BY load_date DESC, ingestion_ts DESC, source_file DESC, COLUMNS(*) DESC NULLS LAST

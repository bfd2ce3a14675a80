SELECT DISTINCT ON (customer_id) * FROM {stg_customers} AS staged
ORDER BY load_date DESC, ingestion_ts DESC, source_file DESC, COLUMNS(*) DESC NULLS LAST

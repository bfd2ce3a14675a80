SELECT DISTINCT ON (order_id, payment_sequential) * FROM raw_order_payments
ORDER BY load_date DESC, ingestion_ts DESC, source_file DESC, COLUMNS(*) DESC NULLS LAST

SELECT DISTINCT ON (seller_id) * FROM {stg_sellers} AS staged
ORDER BY load_date DESC, ingestion_ts DESC, source_file DESC, COLUMNS(*) DESC NULLS LAST

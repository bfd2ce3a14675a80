WITH daily AS (
    SELECT DISTINCT ON (product_id, load_date) * FROM {stg_products} WHERE product_id IS NOT NULL
    ORDER BY ingestion_ts DESC, source_file DESC, COLUMNS(*) DESC NULLS LAST
), starts AS (
    SELECT *, row(*COLUMNS('^product_')) AS attributes FROM daily
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY product_id ORDER BY load_date)
)
SELECT md5(product_id || '-' || load_date) AS version_key, COLUMNS('^product_'), row_number() OVER w AS version_no,
    load_date AS valid_from, lead(load_date) OVER w AS valid_to, lead(load_date) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY product_id ORDER BY load_date)

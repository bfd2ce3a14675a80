WITH daily AS (
    SELECT DISTINCT ON (customer_id, load_date) * FROM {stg_customers} WHERE customer_id IS NOT NULL
    ORDER BY ingestion_ts DESC, source_file DESC, COLUMNS(*) DESC NULLS LAST
), starts AS (
    SELECT *, [customer_unique_id, customer_zip_code_prefix, customer_city, customer_state] AS attributes FROM daily
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY customer_id ORDER BY load_date)
)
SELECT md5(customer_id || '-' || load_date) AS version_key, COLUMNS('^customer_'), row_number() OVER w AS version_no,
    load_date AS valid_from, lead(load_date) OVER w AS valid_to, lead(load_date) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY customer_id ORDER BY load_date)

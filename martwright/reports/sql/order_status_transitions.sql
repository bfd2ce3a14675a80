WITH daily AS (
    SELECT DISTINCT ON (order_id, load_date) * FROM {stg_orders} WHERE order_id IS NOT NULL
    ORDER BY ingestion_ts DESC, source_file DESC, COLUMNS(*) DESC NULLS LAST
)
SELECT was.order_status AS from_status, now.order_status AS to_status, count(*) AS transitions_cnt,
    count(DISTINCT now.order_id) AS orders_cnt, avg(now.load_date - was.load_date) AS avg_days,
    max(now.load_date - was.load_date) AS max_days
FROM daily AS now ASOF JOIN daily AS was ON was.order_id = now.order_id AND was.load_date < now.load_date
WHERE was.order_status IS DISTINCT FROM now.order_status
GROUP BY ALL

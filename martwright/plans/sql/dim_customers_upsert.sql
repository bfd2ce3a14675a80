WITH cuts AS (SELECT unnest([TIMESTAMPTZ '2018-08-10 00:00:00Z', TIMESTAMPTZ '2018-09-20 00:00:00Z']) AS cut)
SELECT d.*, 1 + (SELECT count(*) FROM cuts WHERE cut <= first_seen) AS first_run,
    1 + (SELECT count(*) FROM cuts WHERE cut <= ingestion_ts) AS last_run
FROM {dim_customers} AS d
JOIN (SELECT customer_id, min(ingestion_ts) AS first_seen FROM raw_customers GROUP BY ALL) AS c
    ON c.customer_id IS NOT DISTINCT FROM d.customer_id

SELECT order_id, customer_id, order_status,
    times[1] AS order_purchase_ts, times[2] AS order_approved_ts, times[3] AS order_delivered_carrier_ts,
    times[4] AS order_delivered_customer_ts, times[5] AS order_estimated_delivery_ts,
    times[1]::DATE AS order_purchase_dt, load_date, ingestion_ts, source_file, source_uri
FROM (
    SELECT *, [
        CASE WHEN written NOT LIKE '0000%' AND regexp_full_match(
            written, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?'
        ) THEN try_cast(written AS TIMESTAMPTZ) END
        FOR written IN [
            order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
            order_delivered_customer_date, order_estimated_delivery_date
        ]
    ] AS times
    FROM raw_orders
)

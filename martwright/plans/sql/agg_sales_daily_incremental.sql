-- After each run a day holds the row of the last run that recomputed it.
WITH computed AS (
    SELECT *, strptime(printf('%08d', order_purchase_date_key), '%Y%m%d')::DATE AS day
    FROM (
        SELECT 1 AS run, * FROM {agg_sales_daily@2018-09-24}
        UNION ALL SELECT 2, * FROM {agg_sales_daily@2018-09-25}
        UNION ALL SELECT 3, * FROM {agg_sales_daily@2018-09-28}
        UNION ALL SELECT 4, * FROM {agg_sales_daily@2018-10-01}
    )
),
run1 AS (FROM computed WHERE run = 1),
run2 AS (FROM run1 UNION ALL FROM computed WHERE run = 2 AND (
    SELECT max(run1.day) IS NULL OR computed.day >= max(run1.day) - 1 FROM run1)),
run3 AS (FROM run2 UNION ALL FROM computed WHERE run = 3 AND (
    SELECT max(run2.day) IS NULL OR computed.day >= max(run2.day) - 1 FROM run2)),
run4 AS (FROM run3 UNION ALL FROM computed WHERE run = 4 AND (
    SELECT max(run3.day) IS NULL OR computed.day >= max(run3.day) - 1 FROM run3))
SELECT * EXCLUDE (run, day) FROM run4 QUALIFY run = max(run) OVER (PARTITION BY day)

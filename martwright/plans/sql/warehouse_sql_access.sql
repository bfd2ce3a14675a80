-- A load shows in the history at once, and in the marts with the next build, which merges the daily KPIs.
WITH history AS {history_relation_totals}, first_marts AS {mart_relation_totals@2018-09-01}, computed AS (
    SELECT *, strptime(printf('%08d', order_purchase_date_key), '%Y%m%d')::DATE AS day
    FROM (SELECT 1 AS run, * FROM {agg_sales_daily@2018-09-01} UNION ALL SELECT 2, * FROM {agg_sales_daily})
), cutoff AS (SELECT max(day) - 1 FROM computed WHERE run = 1), merged AS (
    FROM computed WHERE run = 1 OR (FROM cutoff) IS NULL OR day >= (FROM cutoff)
    QUALIFY run = max(run) OVER (PARTITION BY day)
)
SELECT 'built' AS stage, * FROM {history_relation_totals@2018-09-01}
UNION ALL SELECT 'built', * FROM first_marts
UNION ALL SELECT 'loaded', * FROM history
UNION ALL SELECT 'loaded', * FROM first_marts
UNION ALL SELECT 'rebuilt', * FROM history
UNION ALL SELECT 'rebuilt', * FROM {mart_relation_totals} WHERE relation_name <> 'agg_sales_daily'
UNION ALL SELECT 'rebuilt', 'agg_sales_daily', count(*), 12, NULL, round(sum(gmv_sum), 2) FROM merged

WITH sold AS (SELECT * FROM {agg_sales_daily} JOIN {dim_date} ON date_key = order_purchase_date_key), series AS (
    SELECT date_day, ifnull(orders_cnt, 0) AS orders_cnt, ifnull(gmv_sum, 0) AS gmv_sum
    FROM {dim_date} LEFT JOIN sold USING (date_day)
    WHERE date_day BETWEEN (SELECT min(date_day) FROM sold) AND (SELECT max(date_day) FROM sold)
)
SELECT *, avg(gmv_sum) OVER (ORDER BY date_day ROWS 6 PRECEDING) AS gmv_avg_7d,
    avg(gmv_sum) OVER (ORDER BY date_day ROWS 27 PRECEDING) AS gmv_avg_28d,
    round(sum(gmv_sum) OVER (PARTITION BY last_day(date_day) ORDER BY date_day), 2) AS gmv_month_to_date,
    lag(gmv_sum, 364) OVER (ORDER BY date_day) AS gmv_year_ago
FROM series

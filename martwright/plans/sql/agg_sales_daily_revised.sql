SELECT * FROM {agg_sales_daily@2018-10-01}

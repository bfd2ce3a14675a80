SELECT * FROM {agg_seller_monthly@2018-10-01}

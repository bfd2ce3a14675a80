SELECT * FROM {warehouse_full_refresh@2018-10-01}

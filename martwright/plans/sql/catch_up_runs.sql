SELECT unnest([DATE '2018-09-01', DATE '2018-09-15', DATE '2018-10-01']) AS run_date

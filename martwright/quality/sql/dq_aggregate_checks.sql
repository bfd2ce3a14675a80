SELECT * FROM {dq_suite_report} WHERE model LIKE 'agg%' AND check_type <> 'reconcile'

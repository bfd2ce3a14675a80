SELECT * FROM {dq_suite_report} WHERE model LIKE 'int%'

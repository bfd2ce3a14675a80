SELECT unnest(generate_series(DATE '2018-10-01', DATE '2018-10-09', INTERVAL 1 DAY))::DATE AS batch_date,
    load_no, source_name, file_name
FROM {declared_files}

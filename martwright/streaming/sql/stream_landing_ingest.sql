SELECT r.batch_date, source_name, count(*) - count(reason) AS loaded_cnt, count(reason) AS quarantined_cnt
FROM landing_records AS r JOIN {declared_files} USING (file_name) LEFT JOIN {csv_bad_records} USING (record_id)
GROUP BY ALL

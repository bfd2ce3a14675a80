SELECT batch_date, file_name, if(found_cnt = 0, 'empty_batch', 'missing_file') AS reason, found_cnt
FROM (
    SELECT *, (SELECT count(*) FROM landing_files AS f WHERE f.batch_date = e.batch_date) AS found_cnt
    FROM {expected_files} AS e
) ANTI JOIN landing_files USING (batch_date, file_name)

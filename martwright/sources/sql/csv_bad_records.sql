WITH records AS (SELECT * FROM {split_records} JOIN {declared_files} USING (file_name)),
misfits AS (
    SELECT record_id, arg_min(name, position) AS bad_column
    FROM (
        SELECT record_id, unnest(fields) AS field, unnest(names) AS name, unnest(string_split(types, '')) AS type,
            unnest(range(len(names))) AS position
        FROM records WHERE len(fields) = len(names)
    )
    WHERE field <> '' AND NOT coalesce(CASE type
        WHEN 'w' THEN regexp_full_match(field, '-?\d+') AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN 'm' THEN regexp_full_match(field, '-?0*\d{1,16}(\.\d\d?)?')
        WHEN 'd' THEN regexp_full_match(field, '-?\d+(\.\d+)?') AND isfinite(try_cast(field AS DOUBLE))
        WHEN 't' THEN strftime(try_cast(field AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = field AND field >= '0001'
        ELSE true END, false)
    GROUP BY ALL
)
SELECT record_id, batch_date, file_name,
    CASE sign(len(fields) - len(names)) WHEN -1 THEN 'too_few_fields' WHEN 1 THEN 'too_many_fields' ELSE 'bad_value' END
        AS reason,
    len(fields) AS field_cnt, bad_column, record_text
FROM records LEFT JOIN misfits USING (record_id)
WHERE len(fields) <> len(names) OR bad_column IS NOT NULL

WITH cells AS (
    SELECT h.batch_date, h.file_name, column_no, names[column_no] AS column_name, nullif(fields[column_no], '') AS cell
    FROM (
        SELECT *, unnest(generate_series(1, len(names))) AS column_no
        FROM (SELECT *, string_split(header_line, ',') AS names FROM landing_files)
    ) AS h
    LEFT JOIN {split_records} AS r
        ON r.batch_date = h.batch_date AND r.file_name = h.file_name AND len(fields) = len(names)
), typed AS (
    SELECT batch_date, file_name, column_no, column_name,
        CASE WHEN bool_and(cell IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(regexp_full_match(cell, '-?\d{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '-?\d{1,18}(\.\d+)?')) THEN 'double'
            WHEN bool_and(ifnull(strftime(try_cast(cell AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'), '') = cell)
                THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
        count(cell) AS value_cnt, bool_or(regexp_matches(cell, '^0\d')) AS loses_zeros
    FROM cells GROUP BY ALL
)
SELECT * REPLACE (inferred_type IN ('bigint', 'double') AND loses_zeros AS loses_zeros) FROM typed

SELECT batch_date, file_name, column_no, names[column_no] AS expected_name, written[column_no] AS found_name,
    CASE WHEN expected_name IS NULL THEN 'added' WHEN found_name IS NULL THEN 'dropped'
        WHEN lower(expected_name) = lower(found_name) THEN 'case'
        WHEN list_contains(names, found_name) THEN 'moved' ELSE 'renamed' END AS drift
FROM (
    SELECT *, unnest(generate_series(1, greatest(len(names), len(written)))) AS column_no
    FROM (SELECT *, string_split(header_line, ',') AS written FROM landing_files)
    JOIN {declared_files} USING (file_name)
)
WHERE names[column_no] IS DISTINCT FROM written[column_no]

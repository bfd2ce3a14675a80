SELECT *, [
    if(token LIKE '"%', replace(token[2:-3], '""', '"'), token[:-2])
    FOR token IN regexp_extract_all(record_text || ',', '("([^"]|"")*"|[^,]*),')
] AS fields
FROM landing_records

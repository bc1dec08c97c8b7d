SELECT path, strlen(content) AS size_bytes, modified_at, lower(regexp_extract(path, '\.([^./]*)$', 1)) AS suffix,
    CASE
        WHEN suffix = 'csv' THEN 'text/csv'
        WHEN suffix = 'txt' THEN 'text/plain'
        WHEN suffix IN ('json', 'xml') THEN 'application/' || suffix
        WHEN suffix IN ('yaml', 'yml') THEN 'application/x-yaml'
        ELSE 'application/octet-stream'
    END AS content_type,
    CASE WHEN suffix IN ('json', 'jsonl', 'ndjson') THEN 'json' WHEN suffix IN ('parquet', 'pqt') THEN 'parquet'
        ELSE 'csv'
    END AS read_format
FROM stored_files
WHERE NOT regexp_matches(path, '(^|/)\.[^/]*$')

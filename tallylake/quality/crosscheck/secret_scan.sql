WITH patterns(finding, pattern) AS (
    SELECT keyword, '(?i)' || keyword || '[[:space:]]*=[[:space:]]*["''][^"'']{' || size || ',}["'']'
    FROM (VALUES ('password', 8), ('api_key', 16), ('secret', 16), ('token', 20)) secrets(keyword, size)
    UNION ALL
    SELECT risky, regexp_escape(risky) FROM unnest(['eval(', 'exec(', 'os.system(']) calls(risky)
)
SELECT path, finding, len(regexp_extract_all(content, pattern)) AS matches,
    if(count(*) OVER () > 3, 'FAILED', 'WARNING') AS scan_status
FROM stored_files JOIN patterns ON regexp_matches(content, pattern)
WHERE NOT contains(content, '# noqa')

SELECT split_part(path, '/', 2) AS build_id, split_part(path, '/', 3) AS file_name,
    try_cast(content AS JSON) AS document
FROM stored_files
WHERE regexp_full_match(path, 'builds/[^/]+/[^/]+') AND json_valid(content)

-- uses: build_documents
WITH entries AS (
    SELECT build_id, file_name,
        unnest(json_keys(document, '$.nodes')) AS node_id, unnest(document -> '$.nodes.*') AS node
    FROM build_documents
    UNION ALL
    SELECT build_id, file_name, NULL, unnest(document -> '$.results[*]') FROM build_documents
)
SELECT *, node ->> 'resource_type' AS resource_type,
    list_distinct([item ->> '$' FOR item IN json_extract(node, '$.depends_on.nodes[*]') IF json_type(item) = 'VARCHAR'])
        AS depends_on
FROM entries

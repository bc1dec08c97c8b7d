-- uses: build_nodes
WITH models AS (
    SELECT build_id, node_id,
        if(json_type(node, '$.name') = 'VARCHAR', node ->> 'name', NULL) AS model_name,
        if(json_type(node, '$.original_file_path') = 'VARCHAR', node ->> 'original_file_path', '') AS file,
        if(json_type(node, '$.config.materialized') = 'VARCHAR', node ->> '$.config.materialized', 'view')
            AS materialization,
        list_sort([id FOR id IN depends_on IF starts_with(id, 'model.')]) AS dependencies,
        CASE WHEN file LIKE '%staging%' THEN 'Staging' WHEN file LIKE '%intermediate%' THEN 'Intermediate'
            WHEN file LIKE '%marts%' THEN 'Marts' ELSE 'Unknown'
        END AS layer
    FROM build_nodes
    WHERE file_name = 'manifest.json' AND resource_type = 'model' AND node_id IS NOT NULL
),
tested AS (
    SELECT build_id, unnest(depends_on) AS node_id,
        if(json_type(node, '$.test_metadata.name') = 'VARCHAR', node ->> '$.test_metadata.name', 'test') AS test
    FROM build_nodes
    WHERE file_name = 'manifest.json' AND resource_type = 'test'
),
sizes AS (
    SELECT build_id, node_id, try_cast(node ->> '$.stats.row_count.value' AS BIGINT) AS row_count
    FROM build_nodes
    WHERE file_name = 'catalog.json' AND json_type(node, '$.stats.row_count.value') IN ('BIGINT', 'UBIGINT')
)
SELECT models.* EXCLUDE file, coalesce(row_count, 0) AS row_count, coalesce(tests, []) AS tests,
    layer = 'Unknown' OR regexp_full_match(
        concat(layer, ':', model_name), '(Staging:stg|Intermediate:int|Marts:(dim|fct|mart))_[a-z_]+') AS name_ok
FROM models
LEFT JOIN sizes USING (build_id, node_id)
LEFT JOIN (SELECT build_id, node_id, list(test ORDER BY test) AS tests FROM tested GROUP BY ALL)
    USING (build_id, node_id)

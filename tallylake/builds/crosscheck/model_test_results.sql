-- uses: build_nodes
WITH tests AS (
    SELECT build_id, unnest(depends_on) AS node_id, node ->> 'status' AS status,
        if(json_type(node, '$.unique_id') = 'VARCHAR', split_part(node ->> 'unique_id', '.', -1), '') AS name,
        if(json_type(node, '$.execution_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            try_cast(node ->> 'execution_time' AS DOUBLE), 0) AS seconds
    FROM build_nodes
    WHERE file_name = 'run_results.json' AND resource_type = 'test' AND node_id IS NULL
)
SELECT build_id, node_id,
    CASE
        WHEN contains(name, 'not_null') THEN 'Data Quality'
        WHEN contains(name, 'unique') THEN 'Data Integrity'
        WHEN contains(name, 'relationships') THEN 'Referential Integrity'
        WHEN contains(name, 'accepted_values') THEN 'Domain Validation'
        WHEN contains(name, 'expression_is_true') THEN 'Business Logic'
        WHEN contains(name, 'accepted_range') THEN 'Range Validation'
        ELSE 'Other Tests'
    END AS category,
    count(*) FILTER (status = 'success') AS passed, count(*) FILTER (status = 'error') AS failed,
    count(*) - passed - failed AS skipped, 100 * passed / count(*) AS pass_pct, sum(seconds) AS execution_seconds
FROM tests
WHERE starts_with(node_id, 'model.')
GROUP BY build_id, node_id, category

WITH entries AS (
    SELECT line_id, unnest(json_keys(document)) AS name, unnest(document -> '$.*') AS value
    FROM (SELECT DISTINCT line_id, try_cast(line AS JSON) AS document FROM run_logs)
),
typed AS (
    SELECT line_id,
        map_from_entries(list((name, value ->> '$')) FILTER (json_type(value) = 'VARCHAR')) AS texts,
        map_from_entries(list((name, try_cast(value AS BIGINT))) FILTER (json_type(value) LIKE '%BIGINT')) AS integers,
        map_from_entries(list((name, try_cast(value AS DOUBLE)))
            FILTER (json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE'))) AS numbers,
        bool_or(value::VARCHAR = 'true') FILTER (name = 'success' AND json_type(value) = 'BOOLEAN') AS success
    FROM entries
    GROUP BY line_id
)
SELECT line_id, try_cast(rtrim(texts['timestamp'], 'Z') AS TIMESTAMP) AS ts, texts['event_type'] AS event_type,
    texts['level'] AS level, texts['component'] AS component, texts['run_id'] AS run_id,
    texts['correlation_id'] AS correlation_id, texts['operation'] AS operation, texts['table_name'] AS table_name,
    integers['record_count'] AS record_count, integers['duration_ms'] AS duration_ms, success,
    texts['status'] AS status, texts['model_name'] AS model_name, integers['rows_affected'] AS rows_affected,
    numbers['metric_value'] AS metric_value, texts['error_type'] AS error_type, texts['error_message'] AS error_message
FROM typed
WHERE event_type IS NOT NULL AND ts IS NOT NULL
    AND regexp_full_match(texts['timestamp'], '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z?')

-- uses: log_events
SELECT run_id, count(*) AS event_count, count(*) FILTER (event_type = 'error') AS error_count,
    min(ts) FILTER (event_type = 'run_start') AS started_at, max(ts) FILTER (event_type = 'run_end') AS ended_at,
    epoch(ended_at - started_at) AS duration_seconds,
    coalesce(last(if(success, 'succeeded', 'failed') ORDER BY ts, line_id) FILTER (event_type = 'run_end'),
        'unfinished') AS status,
    count(DISTINCT table_name) FILTER (is_load) AS tables_loaded,
    coalesce(sum(record_count) FILTER (is_load), 0)::BIGINT AS records_loaded
FROM (SELECT *, event_type = 'data_operation' AND operation = 'load' AND success AS is_load FROM log_events)
WHERE run_id IS NOT NULL
GROUP BY run_id

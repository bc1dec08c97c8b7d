-- uses: parse_run_logs
SELECT coalesce(operation, 'unknown') AS operation, coalesce(table_name, 'unknown') AS table_name,
    count(*) AS operations, count(*) FILTER (NOT success) AS failed,
    coalesce(sum(record_count), 0)::BIGINT AS total_records, coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms,
    avg(duration_ms) AS avg_duration_ms,
    coalesce(max(record_count::HUGEINT * 1000 // nullif(duration_ms, 0))
        FILTER (record_count > 0 AND duration_ms > 0), 0)::BIGINT AS max_records_per_second,
    count(*) FILTER (performance_tier = 'fast') AS fast, count(*) FILTER (performance_tier = 'normal') AS normal,
    count(*) FILTER (performance_tier = 'slow') AS slow
FROM parse_run_logs
WHERE event_type = 'data_operation'
GROUP BY 1, 2

-- uses: log_events
SELECT line_id, ts, event_type, level, component, run_id, correlation_id, operation, table_name, record_count,
    duration_ms, success,
    ['fast', 'normal', 'slow'][1 + (duration_ms >= 1000)::INT + (duration_ms >= 5000)::INT] AS performance_tier
FROM log_events

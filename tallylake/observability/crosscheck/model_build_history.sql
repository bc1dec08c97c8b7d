-- uses: log_events
SELECT correlation_id, model_name, count(*) FILTER (event_type = 'model_start') AS attempts,
    min(ts) FILTER (event_type = 'model_start') AS started_at,
    max(ts) FILTER (event_type = 'model_success') AS finished_at, bool_or(event_type = 'model_success') AS succeeded,
    last(rows_affected ORDER BY ts, line_id) FILTER (event_type = 'model_success') AS rows_affected,
    epoch(finished_at - started_at) AS duration_seconds,
    min(metric_value) FILTER (event_type = 'quality_metric') AS min_quality
FROM log_events
WHERE event_type IN ('model_start', 'model_success', 'quality_metric')
    AND correlation_id IS NOT NULL AND model_name IS NOT NULL
GROUP BY correlation_id, model_name

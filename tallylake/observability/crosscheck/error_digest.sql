-- uses: log_events
SELECT coalesce(component, 'unknown') AS component, coalesce(operation, 'unknown') AS operation,
    coalesce(error_type, 'unknown') AS error_type, count(*) AS errors, count(DISTINCT run_id) AS runs,
    min(ts) AS first_seen, max(ts) AS last_seen, last(error_message ORDER BY ts, line_id) AS latest_message
FROM log_events
WHERE event_type = 'error'
GROUP BY 1, 2, 3

-- uses: log_events
WITH steps AS (
    SELECT *, lead(event_type) OVER calls AS next_type, lead(ts) OVER calls AS next_ts
    FROM log_events
    WHERE event_type IN ('function_start', 'function_end', 'error') AND run_id IS NOT NULL AND operation IS NOT NULL
    WINDOW calls AS (PARTITION BY run_id, operation ORDER BY ts, line_id)
)
SELECT line_id, run_id, operation, ts AS started_at, if(next_type != 'function_start', next_ts, NULL) AS ended_at,
    epoch(ended_at - ts) AS duration_seconds,
    CASE WHEN ended_at IS NULL THEN 'unfinished' WHEN next_type = 'error' THEN 'failed' ELSE 'completed' END AS outcome
FROM steps
WHERE event_type = 'function_start'

-- uses: firing_points
WITH runs AS (
    SELECT *, count(*) FILTER (NOT firing) OVER series AS run, lead(ts) OVER series AS next_ts
    FROM firing_points
    WINDOW series AS (PARTITION BY rule_id, worker_id ORDER BY place)
)
SELECT rule_id, worker_id, severity, first(point_id ORDER BY place) AS trigger_point_id, min(ts) AS triggered_at,
    first(value ORDER BY place) AS trigger_value, count(*) AS firing_points,
    last(next_ts ORDER BY place) AS resolved_at,
    if(resolved_at IS NULL, 'active', 'resolved') AS status
FROM runs
WHERE firing
GROUP BY rule_id, worker_id, severity, run

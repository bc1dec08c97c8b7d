-- uses: usable_points
SELECT point_id, worker_id, metric_name, unit, ts, value
FROM usable_points
QUALIFY ts >= max(ts) OVER () - INTERVAL 1 HOUR

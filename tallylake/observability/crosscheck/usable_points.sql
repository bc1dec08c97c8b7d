SELECT *, row_number() OVER (PARTITION BY worker_id, metric_name ORDER BY ts, point_id) AS place
FROM (SELECT DISTINCT * EXCLUDE tags FROM metric_points WHERE isfinite(value))

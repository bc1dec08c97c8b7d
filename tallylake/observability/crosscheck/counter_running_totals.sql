-- uses: usable_points
SELECT point_id, worker_id, metric_name, ts, value AS increment,
    sum(value) OVER (PARTITION BY worker_id, metric_name ORDER BY place) AS counter_value
FROM usable_points
WHERE metric_type = 'counter'

-- uses: firing_points
SELECT rule_id, point_id, worker_id, ts, value, severity, if(firing, 'triggered', 'resolved') AS notification
FROM firing_points
QUALIFY firing != lag(firing, 1, false) OVER (PARTITION BY rule_id, worker_id ORDER BY place)

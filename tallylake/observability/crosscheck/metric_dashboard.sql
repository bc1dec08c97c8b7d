-- uses: usable_points
SELECT worker_id, metric_name, first(metric_type ORDER BY place) AS metric_type, first(unit ORDER BY place) AS unit,
    count(*) AS point_count, last(value ORDER BY place) AS latest_value, max(ts) AS latest_ts,
    count(recent) AS recent_count, min(recent) AS recent_min, max(recent) AS recent_max, avg(recent) AS recent_avg,
    median(recent) AS recent_median, sum(recent) AS recent_sum,
    if(count(recent) = 1, 0, stddev_samp(recent)) AS recent_std
FROM (SELECT *, if(ts >= max(ts) OVER () - INTERVAL 5 MINUTE, value, NULL) AS recent FROM usable_points)
GROUP BY worker_id, metric_name

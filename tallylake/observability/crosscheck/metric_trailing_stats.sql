-- uses: usable_points
SELECT point_id, worker_id, metric_name, ts, count(*) OVER recent AS window_count, min(value) OVER recent AS window_min,
    max(value) OVER recent AS window_max, sum(value) OVER recent AS window_sum, avg(value) OVER recent AS window_avg,
    median(value) OVER recent AS window_median,
    if(window_min = window_max, 0, stddev_samp(value) OVER recent) AS window_std
FROM usable_points
WINDOW recent AS (PARTITION BY worker_id, metric_name ORDER BY ts RANGE INTERVAL 5 MINUTE PRECEDING)

-- uses: usable_points
SELECT metric_name, window_start, count(*) AS point_count, min(value) AS min_value, max(value) AS max_value,
    sum(value) AS sum_value, avg(value) AS avg_value, coalesce(stddev_samp(value), 0) AS std_value,
    list(value) AS all_values
FROM (SELECT *, date_trunc('minute', ts) - to_minutes(unnest(range(5))) AS window_start FROM usable_points)
GROUP BY metric_name, window_start

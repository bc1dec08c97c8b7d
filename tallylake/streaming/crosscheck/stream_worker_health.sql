-- uses: health_states
SELECT worker_id, arg_max(failures, place) < 3 AS is_healthy, arg_max(failures, place) AS failures,
    max(ts) AS last_check, count(*) FILTER (earlier = 2 AND NOT passed) AS times_unhealthy
FROM health_states
GROUP BY worker_id

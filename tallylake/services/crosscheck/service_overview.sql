-- uses: worker_states
SELECT count(*) AS requests, count(*) FILTER (status_code = 200) AS successes, requests - successes AS failures,
    coalesce(avg(response_ms) FILTER (status_code = 200), 0) AS avg_response_ms,
    count(*) - count(worker_id) AS unrouted,
    count(*) FILTER (ts >= (SELECT max(ts) FROM request_log) - INTERVAL 1 MINUTE) AS requests_last_minute,
    (SELECT count(*) FROM worker_states WHERE is_target) AS healthy_workers,
    (SELECT count(*) FROM worker_states WHERE is_ailing) AS unhealthy_workers,
    (SELECT count(*) FROM worker_states WHERE NOT is_live) AS offline_workers
FROM request_log

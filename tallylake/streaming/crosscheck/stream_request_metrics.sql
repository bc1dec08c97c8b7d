SELECT worker_id, date_trunc('minute', ts) AS minute_start, count(*) AS requests,
    count(*) FILTER (status_code = 200) AS successes, requests - successes AS failures,
    coalesce(avg(response_ms) FILTER (status_code = 200), 0) AS avg_response_ms, max(response_ms) AS max_response_ms
FROM request_log
WHERE worker_id IS NOT NULL
GROUP BY 1, 2

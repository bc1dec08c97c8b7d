-- uses: stream_worker_health
WITH workers AS (
    SELECT worker_id, count(*) AS requests, count(*) FILTER (status_code = 200) AS successes,
        count(*) FILTER (status_code IS DISTINCT FROM 200) AS failures,
        coalesce(avg(response_ms) FILTER (status_code = 200), 0) AS avg_response_ms,
        coalesce(any_value(h.is_healthy), true) AS is_healthy, coalesce(any_value(h.failures), 0) AS check_failures
    FROM request_log LEFT JOIN stream_worker_health h USING (worker_id)
    WHERE worker_id IS NOT NULL
    GROUP BY worker_id
)
SELECT *, CASE WHEN is_healthy
    THEN row_number() OVER (PARTITION BY is_healthy ORDER BY check_failures, avg_response_ms, worker_id)
    END AS target_rank
FROM workers

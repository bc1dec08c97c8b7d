-- uses: stream_worker_health
SELECT worker_id,
    status NOT IN ('stopped', 'failed') AND ts + INTERVAL 15 SECOND >= max(ts) OVER () AS is_live,
    is_live AND (status = 'unhealthy' OR is_healthy IS false) AS is_ailing,
    is_live AND NOT is_ailing AND status IN ('healthy', 'busy') AS is_target
FROM worker_checks LEFT JOIN stream_worker_health USING (worker_id)
QUALIFY row_number() OVER (PARTITION BY worker_id ORDER BY ts DESC, check_id DESC) = 1

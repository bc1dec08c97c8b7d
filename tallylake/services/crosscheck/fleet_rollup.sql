WITH last_checks AS (
    SELECT *, date_trunc('minute', ts) AS minute_start FROM worker_checks
    QUALIFY row_number() OVER (PARTITION BY worker_id, minute_start ORDER BY ts DESC, check_id DESC) = 1
)
SELECT minute_start, worker_type, count(*) AS workers, count(*) FILTER (status = 'healthy') AS healthy,
    count(*) FILTER (status = 'busy') AS busy, count(*) FILTER (status = 'unhealthy') AS unhealthy,
    sum(current_tasks)::BIGINT AS running_tasks, avg(cpu_usage) AS avg_cpu, avg(memory_usage) AS avg_memory,
    avg(uptime_seconds) AS avg_uptime, busy / greatest(healthy, 1) AS utilization,
    CASE WHEN utilization > 0.8 THEN 'high' WHEN utilization < 0.2 THEN 'low' ELSE 'normal' END AS pressure
FROM last_checks
GROUP BY minute_start, worker_type

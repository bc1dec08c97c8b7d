-- uses: alert_episodes
SELECT severity, enabled_rules, count(*) FILTER (status = 'active') AS active_alerts,
    count(resolved_at) AS resolved_alerts, count(DISTINCT worker_id) FILTER (status = 'active') AS workers_alerting,
    avg(epoch(resolved_at - triggered_at)) AS avg_resolution_seconds,
    coalesce(max(resolved_at, 10), []) AS recent_resolutions
FROM (SELECT severity, count(*) FILTER (enabled) AS enabled_rules FROM alert_rules GROUP BY severity)
LEFT JOIN alert_episodes USING (severity)
GROUP BY severity, enabled_rules

-- uses: alert_episodes
SELECT e.rule_id, trigger_point_id, e.worker_id, severity, triggered_at, resolved_at,
    count(ack_id) AS acknowledgements, max(a.acknowledged_at) AS acknowledged_at,
    last(CASE WHEN ack_id IS NOT NULL THEN coalesce(a.acknowledged_by, 'system') END ORDER BY a.acknowledged_at, ack_id)
        AS acknowledged_by,
    (epoch_us(min(a.acknowledged_at)) - epoch_us(triggered_at)) / 1e6 AS seconds_to_acknowledge,
    CASE WHEN resolved_at IS NOT NULL THEN 'resolved' WHEN count(ack_id) > 0 THEN 'acknowledged' ELSE 'active' END
        AS status
FROM alert_episodes e
LEFT JOIN (SELECT DISTINCT * FROM alert_acks) a ON a.rule_id = e.rule_id AND a.worker_id = e.worker_id
    AND a.acknowledged_at >= triggered_at AND a.acknowledged_at < coalesce(resolved_at, 'infinity')
GROUP BY e.rule_id, trigger_point_id, e.worker_id, severity, triggered_at, resolved_at

-- uses: health_states
SELECT check_id, worker_id, ts, 'unhealthy' AS new_state, failures FROM health_states WHERE earlier = 2 AND NOT passed
UNION ALL
SELECT check_id, worker_id, ts, 'healthy', earlier FROM health_states WHERE earlier >= 3 AND passed

SELECT check_id, worker_id, ts AS last_seen, ts + INTERVAL 15 SECOND AS timed_out_at,
    lead(ts) OVER (PARTITION BY worker_id ORDER BY ts, check_id) AS resumed_at
FROM worker_checks
QUALIFY status NOT IN ('stopping', 'stopped') AND coalesce(resumed_at, max(ts) OVER ()) > timed_out_at

-- uses: worker_states
WITH served AS (
    SELECT worker_id, count(request_id) AS requests, max(ts) AS last_request_at,
        count(*) FILTER (
            epoch_us(ts) + 1000 * response_ms::HUGEINT > (SELECT epoch_us(max(ts)) FROM request_log)) AS in_flight
    FROM worker_states LEFT JOIN request_log USING (worker_id)
    WHERE is_target
    GROUP BY worker_id
)
SELECT *, row_number() OVER (ORDER BY in_flight, requests, worker_id) AS target_rank FROM served

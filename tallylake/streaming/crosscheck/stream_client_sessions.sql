-- uses: sticky_sessions
SELECT session_id, s.client_id, s.worker_id, session_start, max(ts) AS last_request_at, count(*) AS requests,
    count(*) FILTER (status_code IS DISTINCT FROM 200) AS failures
FROM sticky_sessions s JOIN request_log USING (request_id)
GROUP BY ALL

-- uses: ordered_queue_events
WITH messages AS (
    SELECT message_id, now, first(queue_name ORDER BY place) FILTER (event_type = 'sent') AS queue_name,
        first(coalesce(priority, 0) ORDER BY place) FILTER (event_type = 'sent') AS priority,
        min(ts) FILTER (event_type = 'sent') AS created_at, max(failures) AS retry_count,
        min(ts) FILTER (completions > 0) AS completed_at, min(ts) FILTER (failures > 3) AS dead_at,
        max(ts) FILTER (event_type = 'received' AND completions = 0) AS received_at,
        last(event_type ORDER BY place) AS last_type, max(ts) AS last_at
    FROM ordered_queue_events
    GROUP BY message_id, now
)
SELECT message_id, queue_name, priority, created_at,
    CASE WHEN completed_at IS NOT NULL THEN 'completed' WHEN retry_count > 3 THEN 'dead_letter'
        WHEN last_type = 'received' THEN 'processing' WHEN epoch(now - created_at) > 3600 THEN 'expired' ELSE 'pending'
    END AS status,
    retry_count, coalesce(completed_at, dead_at) AS finished_at,
    epoch(completed_at - received_at) AS processing_seconds,
    status = 'processing' AND epoch(now - last_at) > 30 AS overdue
FROM messages
WHERE created_at IS NOT NULL

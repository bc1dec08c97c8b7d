SELECT queue_name, date_trunc('minute', ts) AS minute_start, count(*) FILTER (event_type = 'sent') AS sent,
    count(*) FILTER (event_type = 'received') AS received, count(*) FILTER (event_type = 'failed') AS failed,
    count(*) FILTER (event_type = 'completed') AS completed,
    max(ts) FILTER (event_type = 'completed') AS last_completed_at
FROM (SELECT DISTINCT * FROM queue_events)
GROUP BY 1, 2

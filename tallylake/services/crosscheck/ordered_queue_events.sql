SELECT *, row_number() OVER (ORDER BY ts, event_id) AS place, max(ts) OVER () AS now,
    count(*) FILTER (event_type = 'failed') OVER (PARTITION BY message_id ORDER BY ts, event_id) AS failures,
    count(*) FILTER (event_type = 'completed') OVER (PARTITION BY message_id ORDER BY ts, event_id) AS completions
FROM (SELECT DISTINCT * FROM queue_events)

-- uses: ordered_queue_events
WITH depths AS (
    SELECT *,
        sum((event_type = 'sent' OR event_type = 'failed' AND failures <= 3)::INT - (event_type = 'received')::INT)
        OVER (PARTITION BY queue_name ORDER BY place)::BIGINT AS depth
    FROM ordered_queue_events
)
SELECT queue_name, date_trunc('hour', ts) AS hour_start, count(*) FILTER (event_type = 'sent') AS sent,
    max(depth) AS peak_depth, last(depth ORDER BY place) AS closing_depth,
    count(*) FILTER (event_type = 'sent' AND depth - 1 >= 1000) AS overflow_sends
FROM depths
GROUP BY 1, 2

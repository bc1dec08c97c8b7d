-- uses: message_states
SELECT message_id, queue_name, finished_at, processing_seconds, count(*) OVER so_far AS processed,
    avg(processing_seconds) OVER so_far AS running_avg_seconds
FROM message_states
WHERE processing_seconds IS NOT NULL
WINDOW so_far AS (PARTITION BY queue_name ORDER BY finished_at, message_id)

-- uses: message_states
SELECT queue_name, count(*) AS total_messages, count(*) FILTER (status = 'pending') AS pending,
    count(*) FILTER (status = 'processing') AS processing, count(*) FILTER (status = 'completed') AS completed,
    count(*) FILTER (status = 'expired') AS expired, count(*) FILTER (status = 'dead_letter') AS dead_letter,
    sum(least(retry_count, 3))::BIGINT AS retries, coalesce(avg(processing_seconds), 0) AS avg_processing_seconds,
    max(finished_at) FILTER (status = 'completed') AS last_processed,
    bool_and(status NOT IN ('pending', 'processing')) AS all_done
FROM message_states
GROUP BY queue_name

-- uses: message_states
SELECT message_id, queue_name, created_at, status AS outcome,
    coalesce(finished_at, created_at + INTERVAL 3600 SECOND) AS outcome_at, retry_count
FROM message_states
WHERE status IN ('completed', 'dead_letter', 'expired')

-- uses: message_states
WITH lists AS (
    SELECT *, 'next_batch' AS list_name,
        row_number() OVER (PARTITION BY queue_name ORDER BY priority DESC, created_at, message_id) AS place
    FROM message_states WHERE status = 'pending'
    UNION ALL
    SELECT *, 'dead_letters', row_number() OVER (PARTITION BY queue_name ORDER BY finished_at DESC, message_id DESC)
    FROM message_states WHERE status = 'dead_letter'
    UNION ALL
    SELECT *, 'history', row_number() OVER (PARTITION BY queue_name ORDER BY created_at DESC, message_id DESC)
    FROM message_states WHERE status IN ('completed', 'dead_letter')
)
SELECT queue_name, list_name, place::INT AS list_position, message_id, priority, created_at, status
FROM lists
WHERE place <= if(list_name = 'next_batch', 10, 100)

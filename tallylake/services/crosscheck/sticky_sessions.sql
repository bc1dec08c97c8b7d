WITH RECURSIVE routed AS (
    SELECT request_id, client_id, worker_id, ts,
        row_number() OVER (PARTITION BY client_id ORDER BY ts, request_id) AS place
    FROM request_log
    WHERE client_id IS NOT NULL AND worker_id IS NOT NULL
),
walk AS (
    SELECT *, {id: request_id, began: ts, number: 1::BIGINT, place: place} AS open_session FROM routed WHERE place = 1
    UNION ALL
    SELECT r.*, if(
        r.worker_id = w.worker_id AND r.ts <= w.open_session.began + INTERVAL 3600 SECOND,
        w.open_session,
        {id: r.request_id, began: r.ts, number: w.open_session.number + 1, place: r.place})
    FROM walk w JOIN routed r ON r.client_id = w.client_id AND r.place = w.place + 1
)
SELECT request_id, client_id, worker_id, open_session.id AS session_id, open_session.began AS session_start,
    open_session.number AS session_number, place - open_session.place + 1 AS request_number
FROM walk

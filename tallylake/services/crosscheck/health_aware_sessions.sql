-- uses: health_states
WITH RECURSIVE states AS (
    SELECT worker_id, ts, arg_max(failures, place) < 3 AS healthy FROM health_states GROUP BY worker_id, ts
),
routed AS MATERIALIZED (
    SELECT request_id, client_id, r.worker_id, r.ts, coalesce(healthy, true) AS worker_healthy,
        row_number() OVER (PARTITION BY client_id ORDER BY r.ts, request_id) AS place
    FROM request_log r ASOF LEFT JOIN states s ON r.worker_id = s.worker_id AND r.ts >= s.ts
    WHERE client_id IS NOT NULL AND r.worker_id IS NOT NULL
),
visits AS (
    SELECT *, {id: request_id, began: ts, number: 1::BIGINT, place: place} AS open_session FROM routed WHERE place = 1
    UNION ALL
    SELECT r.*, if(
        r.worker_healthy AND r.worker_id = v.worker_id AND r.ts <= v.open_session.began + INTERVAL 3600 SECOND,
        v.open_session,
        {id: r.request_id, began: r.ts, number: v.open_session.number + 1, place: r.place})
    FROM visits v JOIN routed r ON r.client_id = v.client_id AND r.place = v.place + 1
)
SELECT request_id, client_id, worker_id, worker_healthy, open_session.id AS session_id,
    open_session.began AS session_start, open_session.number AS session_number,
    place - open_session.place + 1 AS request_number
FROM visits

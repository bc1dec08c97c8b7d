WITH served AS (
    SELECT *, row_number() OVER (PARTITION BY worker_id ORDER BY ts, request_id) AS place,
        ts + to_milliseconds(greatest(response_ms, 60000)) AS matters_until
    FROM request_log
    WHERE worker_id IS NOT NULL
),
counted AS (
    SELECT r.request_id, count(*) FILTER (r.ts < other.ts + to_milliseconds(other.response_ms)) AS in_flight,
        count(*) FILTER (other.ts >= r.ts - INTERVAL 60 SECOND) AS requests_last_minute
    FROM served r
    JOIN served other ON other.worker_id = r.worker_id AND other.place <= r.place AND other.matters_until >= r.ts
    GROUP BY r.request_id
)
SELECT request_id, worker_id, ts, in_flight, max(in_flight) OVER so_far AS peak_in_flight, requests_last_minute,
    coalesce(avg(response_ms) FILTER (status_code = 200) OVER so_far, 0) AS running_avg_ms
FROM served JOIN counted USING (request_id)
WINDOW so_far AS (PARTITION BY worker_id ORDER BY place)

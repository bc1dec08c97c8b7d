SELECT trace_id, count(*) AS span_count, count(*) - count(end_time) AS open_spans, min(start_time) AS started_at,
    max(epoch(coalesce(end_time, start_time) - start_time)) AS total_duration,
    list(DISTINCT service_name ORDER BY service_name) AS services,
    count(*) FILTER (tags['status'] = 'error') AS error_spans,
    coalesce(sum(len([entry FOR entry IN logs IF entry.level = 'error'])), 0)::BIGINT AS error_logs,
    min(start_time) >= max(max(start_time)) OVER () - INTERVAL 1 HOUR AS in_last_hour
FROM (SELECT DISTINCT ON (span_id) * FROM trace_spans)
GROUP BY trace_id

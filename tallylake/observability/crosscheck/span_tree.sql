WITH RECURSIVE spans AS (SELECT DISTINCT span_id, trace_id, parent_span_id, service_name FROM trace_spans),
rooted AS (
    SELECT span_id, trace_id, span_id AS root_span_id, 0 AS depth FROM spans WHERE parent_span_id IS NULL
    UNION ALL
    SELECT s.span_id, s.trace_id, root_span_id, depth + 1
    FROM rooted r JOIN spans s ON s.parent_span_id = r.span_id AND s.trace_id = r.trace_id
)
SELECT s.span_id, s.trace_id, parent.service_name AS parent_service,
    (SELECT count(*) FROM spans c WHERE c.parent_span_id = s.span_id AND c.trace_id = s.trace_id) AS child_count,
    root_span_id, depth
FROM spans s
LEFT JOIN spans parent ON parent.span_id = s.parent_span_id AND parent.trace_id = s.trace_id
LEFT JOIN rooted r ON r.span_id = s.span_id

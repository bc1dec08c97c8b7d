WITH texts AS (
    SELECT 'raw_customer' AS table_name, to_json(t) ->> '$.*' AS cells FROM raw_customer t
    UNION ALL SELECT 'raw_sales_quantity', to_json(t) ->> '$.*' FROM raw_sales_quantity t
    UNION ALL SELECT 'raw_free_of_charge_quantity', to_json(t) ->> '$.*' FROM raw_free_of_charge_quantity t
    UNION ALL SELECT 'cluster_history', to_json(t) ->> '$.*' FROM cluster_history t
    UNION ALL SELECT 'queue_events', to_json(t) ->> '$.*' FROM queue_events t
    UNION ALL SELECT 'request_log', to_json(t) ->> '$.*' FROM request_log t
)
SELECT table_name, count(*) AS row_count, max(len(cells))::INT AS column_count,
    sum(len(cells) - list_count(cells))::BIGINT AS missing_cells,
    100 * missing_cells / (row_count * column_count) AS missing_pct,
    count(DISTINCT cells) AS distinct_rows, row_count - distinct_rows AS duplicate_rows,
    100 * duplicate_rows / row_count AS duplicate_pct, row_count * column_count * 8 / 1048576 AS estimated_size_mb
FROM texts
GROUP BY table_name

-- uses: raw_cells
WITH profiled AS (
    SELECT table_name, column_name, ordinal,
        CASE
            WHEN column_name = 'loaded_at' THEN 'TIMESTAMP'
            WHEN regexp_matches(column_name, '_id$|^year|^month|^quantity') THEN 'INTEGER'
            ELSE 'STRING'
        END AS data_type,
        count(*) - count(cell) AS null_count, 100 * (count(*) - count(cell)) / count(*) AS null_pct,
        count(DISTINCT cell) AS distinct_values,
        if(data_type = 'STRING', coalesce(sum(strlen(cell)), 0), 8 * count(*))::BIGINT AS size_bytes
    FROM raw_cells
    GROUP BY table_name, column_name, ordinal
)
SELECT *, 100 * size_bytes / sum(size_bytes) OVER (PARTITION BY table_name) AS size_pct,
    (row_number() OVER (PARTITION BY table_name ORDER BY size_bytes DESC, ordinal))::INT AS size_rank,
    size_pct > 10 AS is_large
FROM profiled

-- uses: column_profile
WITH large AS (
    SELECT *, (SELECT count(*) FROM raw_cells c WHERE c.table_name = p.table_name AND c.ordinal = 1) AS row_count
    FROM column_profile p
    WHERE is_large
)
SELECT table_name, column_name, size_pct, 'Store it as a category: few of its values differ' AS suggestion
FROM large WHERE data_type = 'STRING' AND 2 * distinct_values < row_count
UNION ALL
SELECT table_name, column_name, size_pct, 'Decide on a default for its nulls'
FROM large WHERE data_type = 'STRING' AND null_count > 0
UNION ALL
SELECT table_name, column_name, size_pct, 'Check whether a narrower integer type holds it'
FROM large WHERE data_type = 'INTEGER'

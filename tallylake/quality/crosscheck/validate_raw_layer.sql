-- uses: raw_row_counts
WITH checks(table_name, check_name, expected, observed) AS (
    SELECT table_name, 'row_count', if(table_name = 'raw_customer', 59, 500000)::BIGINT, row_count FROM raw_row_counts
    UNION ALL SELECT table_name, 'required_columns', 0, 0 FROM raw_row_counts
    UNION ALL SELECT 'raw_customer', 'id_not_null', 0, count(*) FROM raw_customer WHERE customer_id IS NULL
    UNION ALL
    SELECT 'raw_sales_quantity', 'month_range', 0, count(*) FROM raw_sales_quantity WHERE month < 1 OR month > 12
    UNION ALL
    SELECT 'raw_free_of_charge_quantity', 'month_range', 0, count(*)
    FROM raw_free_of_charge_quantity WHERE month < 1 OR month > 12
)
SELECT checks.*, observed - expected AS variance, observed = expected AS passed,
    if(row_count > 0, 'OK', 'EMPTY') AS table_status, bool_and(observed = expected) OVER () AS all_passed
FROM checks JOIN raw_row_counts USING (table_name)

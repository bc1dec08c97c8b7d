-- uses: raw_row_counts
WITH mapping(source_name, target_name) AS (
    VALUES ('customers', 'raw_customer'), ('sales_qty', 'raw_sales_quantity'),
        ('foc_qty', 'raw_free_of_charge_quantity'), ('returns_qty', 'raw_returns_quantity')
)
SELECT source_name, target_name,
    CASE WHEN row_count > 0 THEN 'loaded' WHEN row_count = 0 THEN 'rejected' ELSE 'missing' END AS status,
    row_count AS source_rows, coalesce(row_count, 0) AS loaded_rows, false AS run_ok
FROM mapping LEFT JOIN raw_row_counts ON table_name = target_name

-- uses: monthly_totals, marts_persona_status_change
WITH objects(table_name, layer, column_count, row_count) AS (
    SELECT 'raw_customer', 'Raw', 6, count(*) FROM raw_customer
    UNION ALL SELECT 'raw_sales_quantity', 'Raw', 7, count(*) FROM raw_sales_quantity
    UNION ALL SELECT 'raw_free_of_charge_quantity', 'Raw', 7, count(*) FROM raw_free_of_charge_quantity
    UNION ALL SELECT 'stg_customers', 'Staging', 9, count(*) FROM raw_customer
    UNION ALL SELECT 'stg_sales_transactions', 'Staging', 9, count(*) FROM raw_sales_quantity
    UNION ALL SELECT 'stg_foc_transactions', 'Staging', 9, count(*) FROM raw_free_of_charge_quantity
    UNION ALL SELECT 'int_transactions_unified', 'Intermediate', 7, count(*) FROM int_transactions_unified
    UNION ALL SELECT 'int_customer_analytics', 'Intermediate', 10, count(*) FROM raw_customer
    UNION ALL SELECT 'dim_customers', 'Marts', 7, count(*) FROM raw_customer
    UNION ALL SELECT 'dim_material', 'Marts', 7, count(DISTINCT material_id) FROM monthly_totals
    UNION ALL SELECT 'fct_transactions', 'Marts', 14, count(*) FROM monthly_totals
    UNION ALL SELECT 'marts_persona_status_change', 'Marts', 5, count(*) FROM marts_persona_status_change
    UNION ALL
    SELECT 'marts_customer_summary', 'Marts', (3 + 3 * count(DISTINCT material_id))::INT, count(DISTINCT customer_id)
    FROM raw_customer LEFT JOIN monthly_totals USING (customer_id)
)
SELECT *, if(layer IN ('Raw', 'Marts'), 'table', 'view') AS materialization,
    (sum(row_count) OVER (PARTITION BY layer))::BIGINT AS layer_rows,
    row_count * column_count * 8 / 1048576 AS estimated_size_mb
FROM objects

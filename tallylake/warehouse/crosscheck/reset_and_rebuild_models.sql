-- uses: build_warehouse
SELECT table_name, layer != 'Raw' AS dropped,
    layer = 'Raw' OR table_name IN ('stg_sales_transactions', 'stg_foc_transactions', 'int_transactions_unified')
        AS found,
    if(found, row_count, NULL) AS row_count
FROM build_warehouse

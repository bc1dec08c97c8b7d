-- uses: raw_deliveries
SELECT if(transaction_type = 'sold', 'raw_sales_quantity', 'raw_free_of_charge_quantity') AS table_name,
    customer_id, year, month, material_code,
    if(customer_id IS NULL OR year IS NULL OR month IS NULL OR material_code IS NULL, 'null_key', 'duplicate_key')
        AS violation,
    count(*) AS row_count, count(DISTINCT transaction_id) AS distinct_ids
FROM raw_deliveries
GROUP BY ALL
HAVING violation = 'null_key' OR row_count > 1

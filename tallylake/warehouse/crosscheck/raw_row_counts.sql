SELECT 'raw_customer' AS table_name, count(*) AS row_count FROM raw_customer
UNION ALL SELECT 'raw_sales_quantity', count(*) FROM raw_sales_quantity
UNION ALL SELECT 'raw_free_of_charge_quantity', count(*) FROM raw_free_of_charge_quantity

SELECT 'sold' AS transaction_type, transaction_id, customer_id, year, month, material_code, quantity, loaded_at
FROM raw_sales_quantity
UNION ALL
SELECT 'foc', foc_id, customer_id, year, month, material_code, quantity_foc, loaded_at
FROM raw_free_of_charge_quantity

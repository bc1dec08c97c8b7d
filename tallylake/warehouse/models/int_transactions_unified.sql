-- One max_by per column keeps this a hash aggregate of fixed-width rows that combines copies before the shuffle.
-- Deliveries of a transaction with equal loaded_at are copies of each other, so all columns come from the same row.
-- A WITH clause here or in the staged models would keep other views from finding this one in Spark's cache.
SELECT
    if(is_sold, 'sold', 'foc') AS transaction_type,
    transaction_id,
    customer_id,
    period_key,
    $period_date AS transaction_date,
    material_id,
    quantity
FROM (
    SELECT
        is_sold,
        transaction_id,
        max_by(customer_id, loaded_at) AS customer_id,
        max_by(period_key, loaded_at) AS period_key,
        max_by(material_id, loaded_at) AS material_id,
        max_by(if(is_valid, quantity, NULL), loaded_at) AS quantity
    FROM (
        SELECT *, true AS is_sold FROM $stg_sales_transactions
        UNION ALL
        SELECT *, false AS is_sold FROM $stg_foc_transactions
    )
    GROUP BY transaction_id, is_sold
)
WHERE quantity IS NOT NULL

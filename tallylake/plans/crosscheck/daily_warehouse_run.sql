-- uses: int_transactions_unified
SELECT period_key, count(DISTINCT (customer_id, material_id)) AS fact_rows, count(DISTINCT customer_id) AS customers,
    coalesce(sum(quantity) FILTER (transaction_type = 'sold'), 0)::BIGINT AS sold_quantity,
    coalesce(sum(quantity) FILTER (transaction_type = 'foc'), 0)::BIGINT AS foc_quantity,
    count(*) FILTER (transaction_type = 'sold') AS sold_transactions,
    count(*) FILTER (transaction_type = 'foc') AS foc_transactions
FROM int_transactions_unified
GROUP BY period_key

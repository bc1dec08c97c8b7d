-- uses: int_transactions_unified
SELECT customer_id, period_key, transaction_date, material_id,
    coalesce(sum(quantity) FILTER (transaction_type = 'sold'), 0)::BIGINT AS sold_quantity,
    count(*) FILTER (transaction_type = 'sold') AS sold_transactions,
    coalesce(sum(quantity) FILTER (transaction_type = 'foc'), 0)::BIGINT AS foc_quantity,
    count(*) FILTER (transaction_type = 'foc') AS foc_transactions
FROM int_transactions_unified
GROUP BY ALL

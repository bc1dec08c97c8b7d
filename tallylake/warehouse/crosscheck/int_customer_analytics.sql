-- uses: int_transactions_unified
WITH totals AS (
    SELECT customer_id,
        coalesce(sum(quantity) FILTER (transaction_type = 'sold'), 0)::BIGINT AS total_sold_quantity,
        coalesce(sum(quantity) FILTER (transaction_type = 'foc'), 0)::BIGINT AS total_foc_quantity,
        count(*) FILTER (transaction_type = 'sold') AS total_sold_transactions,
        count(*) FILTER (transaction_type = 'foc') AS total_foc_transactions,
        median(quantity) FILTER (transaction_type = 'sold') AS median_sold_order_size,
        median(quantity) FILTER (transaction_type = 'foc') AS median_foc_order_size,
        max(transaction_date) AS last_activity
    FROM raw_customer LEFT JOIN int_transactions_unified USING (customer_id)
    GROUP BY customer_id
)
SELECT *, total_foc_quantity / greatest(total_sold_quantity + total_foc_quantity, 1) AS foc_ratio,
    foc_ratio > 0.1 AS foc_dependent
FROM totals

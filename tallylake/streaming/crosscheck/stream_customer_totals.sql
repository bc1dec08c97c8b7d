-- uses: monthly_totals
SELECT customer_id, sum(sold_quantity)::BIGINT AS total_sold_quantity, sum(foc_quantity)::BIGINT AS total_foc_quantity,
    sum(sold_transactions)::BIGINT AS total_sold_transactions, sum(foc_transactions)::BIGINT AS total_foc_transactions,
    sum(foc_quantity) / sum(sold_quantity + foc_quantity) AS foc_ratio
FROM monthly_totals
GROUP BY customer_id

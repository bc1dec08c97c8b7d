-- uses: monthly_totals
WITH months AS (
    SELECT month::DATE AS snapshot_date FROM range(DATE '2020-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) m(month)
)
SELECT customer_id, snapshot_date,
    sum(sold_quantity)::BIGINT AS total_sold_quantity,
    sum(foc_quantity)::BIGINT AS total_foc_quantity,
    sum(sold_transactions)::BIGINT AS total_sold_transactions,
    count(DISTINCT material_id) FILTER (sold_transactions > 0) AS active_materials_count,
    date_diff('month', max(transaction_date) FILTER (sold_transactions > 0), snapshot_date)::INT AS months_since_sale
FROM monthly_totals JOIN months ON transaction_date <= snapshot_date
GROUP BY customer_id, snapshot_date

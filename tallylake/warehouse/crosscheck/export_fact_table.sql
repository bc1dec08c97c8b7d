-- uses: monthly_totals
SELECT unnest(['csv', 'parquet']) AS export_name, count(*) AS row_count, min(transaction_date) AS first_date,
    max(transaction_date) AS last_date, count(DISTINCT customer_id) AS customers,
    count(DISTINCT material_id) AS materials, sum(sold_quantity)::BIGINT AS sold_quantity
FROM monthly_totals
UNION ALL BY NAME
SELECT 'sample' AS export_name, least(count(*), 1000) AS row_count FROM monthly_totals

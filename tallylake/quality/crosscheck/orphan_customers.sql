-- uses: raw_deliveries
SELECT customer_id, count(*) FILTER (origin = 'sold') AS sales_rows, count(*) FILTER (origin = 'foc') AS foc_rows,
    count(*) FILTER (origin = 'history') AS history_rows, min(seen) AS first_seen, max(seen) AS last_seen
FROM (
    SELECT customer_id, transaction_type AS origin, loaded_at AS seen FROM raw_deliveries
    UNION ALL SELECT customer_id, 'history', assigned_at FROM cluster_history
)
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM raw_customer)
GROUP BY customer_id

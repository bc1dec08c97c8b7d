-- uses: customer_features, current_personas
WITH customers AS (
    SELECT customer_features.*, coalesce(persona, 'Not Active') AS persona
    FROM customer_features LEFT JOIN current_personas USING (customer_id)
)
SELECT persona, list_position(['Champions', 'Loyalists', 'Potentials'], persona) AS sort_order,
    count(*) AS customer_count, sum(total_sold_quantity)::BIGINT AS total_quantity,
    avg(total_sold_quantity) AS avg_quantity, avg(foc_ratio) AS avg_foc_ratio,
    avg(total_sold_transactions) AS avg_transactions, avg(active_materials_count) AS avg_active_materials,
    100 * count(*) / sum(count(*)) OVER () AS pct_customers,
    100 * sum(total_sold_quantity) / greatest(sum(sum(total_sold_quantity)) OVER (), 1) AS pct_sales
FROM customers
GROUP BY persona

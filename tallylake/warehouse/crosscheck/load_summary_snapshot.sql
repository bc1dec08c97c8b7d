-- uses: monthly_totals
WITH covered AS (SELECT * FROM monthly_totals SEMI JOIN raw_customer USING (customer_id) WHERE period_key <= 202312),
grid AS (
    SELECT customer_id, unnest((SELECT list(DISTINCT material_id) FROM covered)) AS material_id
    FROM (SELECT customer_id FROM covered GROUP BY customer_id HAVING sum(sold_transactions) >= 3)
)
SELECT customer_id, material_id,
    coalesce(sum(sold_quantity), 0)::BIGINT AS total_sold_quantity,
    coalesce(sum(sold_transactions), 0)::BIGINT AS total_sold_transactions,
    sum(foc_quantity) / sum(sold_quantity + foc_quantity) AS foc_ratio
FROM grid LEFT JOIN covered USING (customer_id, material_id)
GROUP BY customer_id, material_id

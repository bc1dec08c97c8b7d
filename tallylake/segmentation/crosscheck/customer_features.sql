-- uses: monthly_totals
WITH bought AS (
    SELECT customer_id, material_id, sum(sold_quantity) AS s, sum(sold_transactions) AS n,
        sum(foc_quantity) / sum(sold_quantity + foc_quantity) AS r
    FROM monthly_totals SEMI JOIN raw_customer USING (customer_id)
    GROUP BY ALL
),
ranks AS (SELECT material_id, row_number() OVER (ORDER BY sum(s) DESC, material_id) AS place FROM bought GROUP BY 1),
shares AS (
    SELECT *, s / nullif(sum(s) OVER (PARTITION BY customer_id), 0) AS part FROM bought JOIN ranks USING (material_id)
)
SELECT customer_id,
    coalesce(sum(s), 0)::BIGINT AS total_sold_quantity,
    coalesce(sum(n), 0)::BIGINT AS total_sold_transactions,
    count(*) FILTER (s > 0) AS active_materials_count,
    coalesce(sum(part * part), 0) AS material_concentration,
    coalesce(sum(part * r), 0) AS foc_ratio,
    max(r) AS max_foc_ratio,
    coalesce(sum(s) / nullif(sum(n), 0), 0) AS avg_transaction_size,
    sum(if(place = 1, s, 0))::BIGINT AS top_1_material_quantity,
    sum(if(place = 1, n, 0))::BIGINT AS top_1_material_transactions,
    sum(if(place = 2, s, 0))::BIGINT AS top_2_material_quantity,
    sum(if(place = 2, n, 0))::BIGINT AS top_2_material_transactions,
    sum(if(place = 3, s, 0))::BIGINT AS top_3_material_quantity,
    sum(if(place = 3, n, 0))::BIGINT AS top_3_material_transactions
FROM raw_customer LEFT JOIN shares USING (customer_id)
GROUP BY customer_id

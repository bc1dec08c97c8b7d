-- uses: monthly_totals
WITH materials AS (
    SELECT material_id, sum(sold_quantity)::BIGINT AS sold_quantity, sum(foc_quantity)::BIGINT AS foc_quantity,
        count(DISTINCT customer_id) FILTER (sold_transactions > 0) AS buyers
    FROM monthly_totals
    GROUP BY material_id
)
SELECT *, 100 * sold_quantity / greatest(sum(sold_quantity) OVER (), 1) AS sold_pct,
    (row_number() OVER (ORDER BY sold_quantity DESC, material_id))::INT AS volume_rank, volume_rank <= 3 AS is_top
FROM materials

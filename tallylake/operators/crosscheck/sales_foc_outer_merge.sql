WITH free AS (
    SELECT customer_id, year, month, material_code, count(*) AS foc_rows, sum(quantity_foc)::BIGINT AS foc_quantity
    FROM raw_free_of_charge_quantity
    GROUP BY ALL
)
SELECT coalesce(s.customer_id, f.customer_id) AS customer_id, coalesce(s.year, f.year) AS year,
    coalesce(s.month, f.month) AS month, coalesce(s.material_code, f.material_code) AS material_code,
    transaction_id, quantity, foc_rows, foc_quantity,
    CASE WHEN transaction_id IS NULL THEN 'right_only' WHEN foc_rows IS NULL THEN 'left_only' ELSE 'both' END AS side
FROM raw_sales_quantity s
FULL JOIN free f
    ON s.customer_id IS NOT DISTINCT FROM f.customer_id AND s.year IS NOT DISTINCT FROM f.year
    AND s.month IS NOT DISTINCT FROM f.month AND s.material_code IS NOT DISTINCT FROM f.material_code

-- uses: monthly_totals
SELECT *, concat_ws('|', customer_id, period_key, material_id) AS surrogate_id,
    customer_id IN (SELECT customer_id FROM raw_customer) AS known_customer,
    (SELECT 'C|' || c.customer_id FROM raw_customer c WHERE c.customer_id = t.customer_id) AS customer_key,
    foc_quantity / (sold_quantity + foc_quantity) AS foc_ratio
FROM monthly_totals t

-- uses: monthly_totals
WITH traded AS (SELECT DISTINCT material_id FROM monthly_totals SEMI JOIN raw_customer USING (customer_id))
SELECT count(*) AS records, count(DISTINCT customer_id) AS customers,
    min(DATE '2024-12-01') AS first_date, max(DATE '2024-12-01') AS last_date,
    (SELECT coalesce(list(material_id ORDER BY material_id), []) FROM traded) AS materials,
    (SELECT 3 * count(*) FROM traded)::INT AS feature_columns
FROM raw_customer

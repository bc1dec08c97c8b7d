WITH texts AS (
    SELECT 'raw_customer' AS table_name, to_json(t) AS cells FROM raw_customer t
    UNION ALL SELECT 'raw_sales_quantity', to_json(t) FROM raw_sales_quantity t
    UNION ALL SELECT 'raw_free_of_charge_quantity', to_json(t) FROM raw_free_of_charge_quantity t
)
SELECT table_name, unnest(json_keys(cells)) AS column_name, generate_subscripts(json_keys(cells), 1)::INT AS ordinal,
    unnest(cells ->> '$.*') AS cell
FROM texts

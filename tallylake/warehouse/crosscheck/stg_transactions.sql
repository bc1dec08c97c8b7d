-- uses: raw_deliveries
SELECT transaction_type, transaction_id, customer_id,
    CASE WHEN year BETWEEN 2020 AND 2024 AND month BETWEEN 1 AND 12 THEN (year * 100 + month)::INT END AS period_key,
    make_date(period_key // 100, period_key % 100, 1) AS transaction_date,
    nullif(regexp_extract(material_code, '^ *[Mm][Aa][Tt]-([0-9]{1,9}) *$', 1), '')::INT AS material_id,
    quantity, loaded_at,
    coalesce(customer_id IS NOT NULL AND period_key > 0 AND material_id >= 0 AND quantity > 0, false) AS is_valid
FROM raw_deliveries

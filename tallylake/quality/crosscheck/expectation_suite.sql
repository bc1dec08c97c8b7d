-- uses: raw_deliveries
WITH results AS (
    SELECT 'raw_customer' AS table_name, unnest([
        ('row_count', '*', (count(*) NOT BETWEEN 50 AND 70)::BIGINT),
        ('not_null', 'customer_id', count(*) - count(customer_id)),
        ('not_null', 'first_name', count(*) - count(first_name)),
        ('not_null', 'last_name', count(*) - count(last_name)),
        ('not_null', 'phone', NULL),
        ('unique', 'customer_id', count(customer_id) - count(DISTINCT customer_id)),
        ('unique', 'email', count(email) - count(DISTINCT email)),
        ('regex', 'email',
            count(*) FILTER (NOT regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')))
    ]) AS result
    FROM raw_customer
    UNION ALL
    SELECT if(transaction_type = 'sold', 'raw_sales_quantity', 'raw_free_of_charge_quantity'), unnest([
        ('row_count', '*', (count(*) NOT BETWEEN 450000 AND 550000)::BIGINT),
        ('not_null', 'customer_id', count(*) - count(customer_id)),
        ('not_null', 'year', count(*) - count(year)),
        ('not_null', 'month', count(*) - count(month)),
        ('not_null', 'material_code', count(*) - count(material_code)),
        ('between', 'year', count(*) FILTER (year < 2020 OR year > 2024)),
        ('in_set', 'month', count(*) FILTER (month < 1 OR month > 12)),
        ('numeric_type', if(transaction_type = 'sold', 'quantity', 'quantity_foc'), 0)
    ])
    FROM raw_deliveries
    GROUP BY transaction_type
)
SELECT table_name, result[1] AS expectation, result[2] AS column_name, result[3] AS failing,
    coalesce(failing = 0, false) AS success
FROM results

-- uses: stg_transactions
WITH increments(increment, cutoff) AS (
    VALUES (1, TIMESTAMP '2024-12-01'), (2, TIMESTAMP '2025-01-01'), (3, TIMESTAMP 'infinity')
),
known AS (
    SELECT * FROM stg_transactions JOIN increments ON loaded_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY increment, transaction_type, transaction_id ORDER BY loaded_at DESC) = 1
),
rebuilt AS (
    SELECT increment, customer_id, period_key, material_id, {
        sold_quantity: coalesce(sum(quantity) FILTER (transaction_type = 'sold'), 0)::BIGINT,
        sold_transactions: count(*) FILTER (transaction_type = 'sold'),
        foc_quantity: coalesce(sum(quantity) FILTER (transaction_type = 'foc'), 0)::BIGINT,
        foc_transactions: count(*) FILTER (transaction_type = 'foc')} AS measures
    FROM known
    WHERE is_valid
    GROUP BY increment, customer_id, period_key, material_id
),
versions AS (
    SELECT customer_id, period_key, material_id, any_value(measures) FILTER (increment = 1) AS after_1,
        any_value(measures) FILTER (increment = 2) AS after_2, any_value(measures) FILTER (increment = 3) AS after_3
    FROM rebuilt
    GROUP BY ALL
)
SELECT customer_id, period_key, material_id, after_3.*,
    CASE WHEN after_3 IS DISTINCT FROM after_2 THEN 3 WHEN after_2 IS DISTINCT FROM after_1 THEN 2 ELSE 1
    END AS last_increment
FROM versions
WHERE after_3 IS NOT NULL

-- uses: stg_customers, int_customer_analytics, fct_transactions
WITH results(model_name, result) AS (
    SELECT 'stg_customers', unnest([
        ('not_null_first_name', 'Data Quality', count(*) - count(first_name)),
        ('not_null_last_name', 'Data Quality', count(*) - count(last_name)),
        ('unique_customer_id', 'Data Integrity', count(customer_id) - count(DISTINCT customer_id)),
        ('accepted_values_email_missing_flag', 'Domain Validation', count(*) FILTER (email_missing_flag NOT IN (0, 1)))
    ])
    FROM stg_customers
    UNION ALL
    SELECT if(transaction_type = 'sold', 'stg_sales_transactions', 'stg_foc_transactions'), unnest([
        ('not_null_customer_id', 'Data Quality', count(*) - count(t.customer_id)),
        ('unique_transaction_id', 'Data Integrity', count(transaction_id) - count(DISTINCT transaction_id)),
        ('relationships_customer_id', 'Referential Integrity', count(t.customer_id) - count(c.customer_id)),
        ('positive_values_quantity', 'Other Tests', count(*) FILTER (quantity <= 0))
    ])
    FROM stg_transactions t LEFT JOIN raw_customer c ON c.customer_id = t.customer_id
    GROUP BY transaction_type
    UNION ALL
    SELECT 'int_customer_analytics', ('accepted_range_foc_ratio', 'Range Validation', count(*))
    FROM int_customer_analytics WHERE foc_ratio NOT BETWEEN 0 AND 1
    UNION ALL
    SELECT 'fct_transactions', unnest([
        ('unique_surrogate_id', 'Data Integrity', count(surrogate_id) - count(DISTINCT surrogate_id)),
        ('relationships_customer_id', 'Referential Integrity', count(*) FILTER (NOT known_customer)),
        ('expression_is_true_total_transactions', 'Business Logic',
            count(*) FILTER (sold_transactions + foc_transactions <= 0))
    ])
    FROM fct_transactions
)
SELECT model_name, result[1] AS test_name, result[2] AS category, result[3] AS failures,
    if(failures = 0, 'PASS', 'FAIL') AS status
FROM results

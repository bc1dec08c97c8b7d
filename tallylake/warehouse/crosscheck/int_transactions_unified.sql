-- uses: stg_transactions
SELECT * EXCLUDE (loaded_at, is_valid)
FROM stg_transactions
QUALIFY row_number() OVER (PARTITION BY transaction_type, transaction_id ORDER BY loaded_at DESC) = 1 AND is_valid

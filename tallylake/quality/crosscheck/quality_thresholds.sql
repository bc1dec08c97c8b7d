-- uses: raw_cells, stg_transactions
WITH cells AS (SELECT table_name, count(cell) / count(*) AS completeness FROM raw_cells GROUP BY table_name),
loads AS (
    SELECT if(transaction_type = 'sold', 'raw_sales_quantity', 'raw_free_of_charge_quantity') AS table_name,
        count(*) - count(period_key) AS outside_window, max(loaded_at) AS last_loaded_at
    FROM stg_transactions
    GROUP BY transaction_type
)
SELECT *, completeness >= 0.95 AS complete_ok, outside_window = 0 AS window_ok,
    epoch(TIMESTAMP '2025-03-09' - last_loaded_at) / 3600 AS hours_since_load
FROM cells LEFT JOIN loads USING (table_name)

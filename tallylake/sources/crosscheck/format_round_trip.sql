SELECT unnest(['json', 'jsonl', 'parquet']) AS file_format, * FROM raw_customer
UNION ALL
SELECT unnest(['csv', 'tsv']), customer_id, nullif(COLUMNS(* EXCLUDE customer_id), '') FROM raw_customer

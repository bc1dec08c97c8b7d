SELECT *, count(*) AS copies FROM raw_sales_quantity GROUP BY ALL

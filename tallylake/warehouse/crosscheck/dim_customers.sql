-- uses: stg_customers, int_customer_analytics, current_personas
SELECT customer_id, 'C|' || customer_id AS customer_key, full_name, country_std,
    coalesce(persona, 'Not Active') AS segment, total_sold_quantity,
    percent_rank() OVER (ORDER BY total_sold_quantity) AS score
FROM stg_customers JOIN int_customer_analytics USING (customer_id) LEFT JOIN current_personas USING (customer_id)

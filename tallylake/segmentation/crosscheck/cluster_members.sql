-- uses: customer_features, current_personas
SELECT * FROM customer_features JOIN current_personas USING (customer_id) WHERE cluster_id IS NOT NULL

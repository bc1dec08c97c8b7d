-- uses: period_personas
SELECT customer_id, cluster_id, persona
FROM period_personas
QUALIFY period_key = max(period_key) OVER (PARTITION BY customer_id)

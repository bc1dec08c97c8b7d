-- uses: period_personas
SELECT customer_id, period_key, lag(period_key) OVER history AS previous_period,
    lag(persona) OVER history AS old_persona, persona AS new_persona
FROM period_personas
WINDOW history AS (PARTITION BY customer_id ORDER BY period_key)

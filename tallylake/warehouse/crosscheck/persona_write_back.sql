-- uses: monthly_totals, period_personas
SELECT t.customer_id, t.period_key, material_id, sold_quantity, foc_quantity, p.period_key AS persona_period, persona
FROM monthly_totals t
ASOF LEFT JOIN period_personas p ON p.customer_id = t.customer_id AND t.period_key >= p.period_key

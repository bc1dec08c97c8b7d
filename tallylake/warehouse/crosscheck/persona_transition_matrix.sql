-- uses: persona_moves
SELECT period_key, old_persona, new_persona, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY period_key, old_persona) AS share
FROM persona_moves
WHERE old_persona IS NOT NULL
GROUP BY period_key, old_persona, new_persona

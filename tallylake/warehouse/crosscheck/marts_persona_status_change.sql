-- uses: persona_moves
SELECT * FROM persona_moves WHERE old_persona IS NULL OR old_persona != new_persona

-- uses: match_vector
SELECT *
FROM match_vector
ORDER BY distance, entity_norm, sanction_id, sanction_name, schema NULLS FIRST,
         program_ids NULLS FIRST
LIMIT 20

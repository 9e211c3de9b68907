-- The best of the matches in $1 for each name and party. 'exact' sorts before 'vector'.
SELECT DISTINCT ON (entity_norm, sanction_id)
       entity_norm, sanction_id, sanction_name, schema, program_ids, match_type, distance
FROM $1
ORDER BY match_type, distance, sanction_name, schema NULLS FIRST, program_ids NULLS FIRST

-- uses: name_totals, name_dictionary
SELECT DISTINCT entity_norm, id AS sanction_id, original_name AS sanction_name, schema, program_ids,
       0::DOUBLE AS distance
FROM name_totals JOIN name_dictionary ON norm_name = entity_norm

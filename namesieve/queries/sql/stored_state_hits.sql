-- uses: entity_mentions, name_dictionary, knn_exact
WITH candidates AS (
    SELECT entity_norm, id AS sanction_id, original_name AS sanction_name, schema, program_ids,
           'exact' AS match_type, 0::DOUBLE AS distance
    FROM entity_lexicon JOIN name_dictionary ON norm_name = entity_norm
    UNION ALL BY NAME
    SELECT * EXCLUDE (neighbour_rank), 'vector' AS match_type FROM knn_exact WHERE distance <= 0.22
)
SELECT * FROM entity_mentions JOIN BEST_MATCHES(candidates) USING (entity_norm)

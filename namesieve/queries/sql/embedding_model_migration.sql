-- uses: knn_exact, name_dictionary, trigram_counts
WITH stored_names AS (
    SELECT entity_norm FROM entity_lexicon UNION SELECT entity_norm FROM entity_embeddings
), sides AS (
    SELECT entity_norm, sanction_id, distance, true AS is_old FROM knn_exact
    UNION ALL
    SELECT entity_norm, sanction_id, distance, false FROM NEAREST_ROWS(stored_names, name_dictionary)
)
SELECT entity_norm, sanction_id,
       CASE WHEN bool_and(is_old) THEN 'lost' WHEN bool_or(is_old) THEN 'kept' ELSE 'gained' END AS outcome,
       min(distance) FILTER (is_old) AS old_distance,
       min(distance) FILTER (NOT is_old) AS new_distance
FROM sides
WHERE distance <= 0.22
GROUP BY entity_norm, sanction_id

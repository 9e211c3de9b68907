-- uses: resolve_matches, name_totals, edited_dictionary, trigram_counts
SELECT entity_norm, sanction_id,
       CASE WHEN was.distance IS NULL THEN 'new'
            WHEN now.distance IS NULL THEN 'cleared'
            ELSE 'changed' END AS outcome,
       was.match_type AS old_match_type, was.distance AS old_distance,
       now.match_type AS new_match_type, now.distance AS new_distance,
       mentions
FROM resolve_matches was
FULL JOIN RESOLVED(name_totals, edited_dictionary) now USING (entity_norm, sanction_id)
JOIN name_totals USING (entity_norm)
WHERE was.match_type IS DISTINCT FROM now.match_type OR was.distance IS DISTINCT FROM now.distance

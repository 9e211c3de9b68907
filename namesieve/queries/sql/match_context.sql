-- uses: closest_matches, recent_samples
SELECT *
FROM (
    SELECT row_number() OVER (
               ORDER BY distance, entity_norm, sanction_id, sanction_name, schema NULLS FIRST,
                        program_ids NULLS FIRST
           )::INT AS match_rank,
           *
    FROM (SELECT DISTINCT * FROM closest_matches)
)
JOIN recent_samples USING (entity_norm)

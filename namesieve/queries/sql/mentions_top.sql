-- uses: resolve_matches, name_totals
SELECT sanction_id, min(sanction_name) AS sanction_name, min(schema) AS schema,
       min(program_ids) AS program_ids, sum(mentions)::BIGINT AS mentions,
       min(first_seen) AS first_seen, max(last_seen) AS last_seen
FROM resolve_matches JOIN name_totals USING (entity_norm)
GROUP BY sanction_id
ORDER BY 5 DESC, sanction_id
LIMIT 200

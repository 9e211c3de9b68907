-- The rows of the seven views, for the mentions $1, the lexicon $2 and the dictionary $3.
WITH hits AS MATERIALIZED (FROM $1 JOIN RESOLVED($2, $3) USING (entity_norm))
SELECT 'v_gkg_entities_rows' AS view_name, count(*) AS row_count FROM $1
UNION ALL SELECT 'v_sanction_names', count(*) FROM $3
UNION ALL SELECT 'v_matches_vector', count(*) FROM NEAREST_ROWS($2, $3) WHERE distance <= 0.22
UNION ALL SELECT 'v_matches_exact', count(DISTINCT (entity_norm, id, original_name, schema, program_ids))
          FROM $2 JOIN $3 ON norm_name = entity_norm
UNION ALL SELECT 'v_gkg_sanctions_hits', count(*) FROM hits
UNION ALL SELECT 'v_sanction_mentions_top', least(count(DISTINCT sanction_id), 200) FROM hits
UNION ALL SELECT 'v_sanction_mentions_daily', count(DISTINCT d) FROM hits

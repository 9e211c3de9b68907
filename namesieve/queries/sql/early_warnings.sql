-- uses: resolve_matches, match_exact, name_totals
SELECT entity_norm, sanction_id, sanction_name, 1 - distance AS risk_score,
       count(*) OVER (PARTITION BY entity_norm) AS matched_ids, mentions, first_seen, last_seen
FROM resolve_matches JOIN name_totals USING (entity_norm) ANTI JOIN match_exact USING (entity_norm)
QUALIFY row_number() OVER (PARTITION BY entity_norm ORDER BY distance, sanction_id) = 1

-- uses: score_matches, name_totals
SELECT request_id, sanction_id, entity_norm, sanction_name, match_type, distance,
       coalesce(risk_score, 0) AS risk_score, coalesce(mentions, 0) AS hits, first_seen, last_seen
FROM lookup_requests
LEFT JOIN (FROM score_matches JOIN name_totals USING (entity_norm)) ON entity_norm = lower(STRIP(name))

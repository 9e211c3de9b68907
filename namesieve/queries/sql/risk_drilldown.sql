-- uses: scored_hits_export, top_risky
SELECT risk_rank, entity_norm, match_type, distance, hits.risk_score
FROM scored_hits_export hits JOIN top_risky USING (entity_norm)

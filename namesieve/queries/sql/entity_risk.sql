-- uses: scored_hits_export
SELECT entity_norm, max(risk_score) AS risk_score FROM scored_hits_export GROUP BY entity_norm

-- uses: entity_risk
SELECT *, row_number() OVER (ORDER BY risk_score DESC, entity_norm)::INT AS risk_rank
FROM entity_risk
QUALIFY risk_rank <= 10

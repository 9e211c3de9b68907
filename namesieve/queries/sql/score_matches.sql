-- uses: resolve_matches
SELECT *, 1 - distance AS risk_score FROM resolve_matches

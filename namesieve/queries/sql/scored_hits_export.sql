-- uses: hits_export
SELECT *, 1 - distance AS risk_score FROM hits_export

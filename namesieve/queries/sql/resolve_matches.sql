-- uses: union_matches
SELECT * FROM BEST_MATCHES(union_matches)

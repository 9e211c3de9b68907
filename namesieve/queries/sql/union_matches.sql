-- uses: match_exact, match_vector
SELECT *, 'exact' AS match_type FROM match_exact UNION ALL SELECT *, 'vector' FROM match_vector

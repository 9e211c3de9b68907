-- uses: entity_mentions, match_exact, nearest_dictionary_rows
WITH candidates AS (
    SELECT *, 'exact' AS match_type FROM match_exact
    UNION ALL
    SELECT *, 'vector' FROM nearest_dictionary_rows
), hits AS (
    FROM entity_mentions JOIN BEST_MATCHES(candidates) USING (entity_norm)
)
SELECT cutoff_pct,
       count(distance) AS hits,
       count(*) FILTER (match_type = 'vector') AS vector_hits,
       count(DISTINCT entity_norm) AS matched_names,
       count(DISTINCT sanction_id) AS parties,
       count(DISTINCT gkgrecordid) AS articles
FROM (SELECT unnest([5, 10, 15, 20, 22, 30]) AS cutoff_pct)
LEFT JOIN hits ON distance <= cutoff_pct / 100
GROUP BY cutoff_pct

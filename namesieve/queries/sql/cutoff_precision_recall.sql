-- uses: name_dictionary, trigram_counts
WITH judged AS (
    SELECT review_id, is_match, sanction_id, KEY(entity_raw) AS entity_norm
    FROM match_reviews
    WHERE is_match IS NOT NULL
), compared AS MATERIALIZED (
    SELECT DISTINCT review_id, norm_name, position, n, squares
    FROM judged JOIN name_dictionary ON id = sanction_id JOIN trigram_counts ON content = entity_norm
), distances AS (
    SELECT review_id, round(1 - sum(a.n * b.n) / sqrt(a.squares * b.squares), 9) AS distance
    FROM compared a JOIN trigram_counts b ON b.content = norm_name AND b.position = a.position
    GROUP BY review_id, norm_name, a.squares, b.squares
), closest AS (
    SELECT is_match, coalesce(min(distance), 1) AS distance
    FROM judged LEFT JOIN distances USING (review_id)
    GROUP BY review_id, is_match
)
SELECT cutoff_pct,
       count(*) FILTER (distance <= cutoff_pct / 100 AND is_match) AS true_pos,
       count(*) FILTER (distance <= cutoff_pct / 100 AND NOT is_match) AS false_pos,
       count(*) FILTER (distance > cutoff_pct / 100 AND is_match) AS false_neg,
       count(*) FILTER (distance > cutoff_pct / 100 AND NOT is_match) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS match_precision,
       true_pos / nullif(true_pos + false_neg, 0) AS match_recall
FROM (SELECT unnest(range(51))::INT AS cutoff_pct) LEFT JOIN closest ON true
GROUP BY cutoff_pct

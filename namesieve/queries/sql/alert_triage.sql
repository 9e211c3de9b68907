-- uses: score_matches, name_totals
WITH last_reviews AS (
    SELECT DISTINCT ON (entity_norm, sanction_id) *
    FROM (SELECT KEY(entity_raw) AS entity_norm, * FROM match_reviews)
    ORDER BY is_match IS NULL, opened_at DESC, review_id DESC
), judged AS (
    SELECT entity_norm, sanction_id, mentions AS hits, risk_score,
           CASE WHEN review_id IS NULL THEN 'new' WHEN is_match IS NULL THEN 'pending'
                WHEN is_match THEN 'confirmed' ELSE 'cleared' END AS status,
           CASE WHEN is_match IS NOT NULL THEN review_id END AS review_id
    FROM score_matches JOIN name_totals USING (entity_norm)
    LEFT JOIN last_reviews USING (entity_norm, sanction_id)
)
SELECT *, CASE WHEN status = 'new' THEN row_number() OVER (
              PARTITION BY status ORDER BY risk_score DESC, hits DESC, entity_norm, sanction_id
          ) END AS queue_no
FROM judged

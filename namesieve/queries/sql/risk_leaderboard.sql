-- uses: article_hits
SELECT sanction_id,
       row_number() OVER (ORDER BY min(distance), count(*) DESC, sanction_id)::INT AS risk_rank,
       1 - min(distance) AS risk_score, count(*) AS mentions, min(d) AS first_seen, max(d) AS last_seen
FROM article_hits
GROUP BY sanction_id
QUALIFY risk_rank <= 200

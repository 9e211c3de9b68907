-- uses: article_hits
SELECT d, sanction_id, count(*) AS hits, count(*) FILTER (match_type = 'exact') AS exact_hits,
       1 - min(distance) AS risk_score
FROM article_hits
GROUP BY d, sanction_id

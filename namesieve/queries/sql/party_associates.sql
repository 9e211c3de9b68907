-- uses: article_hits, article_names, resolve_matches
WITH others AS (
    SELECT *, count(*) OVER (PARTITION BY entity_norm) AS name_articles
    FROM article_names ANTI JOIN resolve_matches USING (entity_norm)
)
SELECT sanction_id, entity_norm,
       row_number() OVER (
           PARTITION BY sanction_id ORDER BY count(*) DESC, entity_norm
       )::INT AS associate_rank,
       count(*) AS shared_articles, name_articles
FROM (SELECT DISTINCT gkgrecordid, sanction_id FROM article_hits) JOIN others USING (gkgrecordid)
GROUP BY sanction_id, entity_norm, name_articles
HAVING count(*) >= 2
QUALIFY associate_rank <= 10

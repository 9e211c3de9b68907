-- uses: article_hits
SELECT entity_norm, sanction_id, schema, match_type,
       count(*) FILTER (
           (entity_type = 'person' AND schema <> 'Person') OR (entity_type = 'org' AND schema = 'Person')
       ) AS conflicting_hits,
       count(*) AS hits
FROM article_hits
GROUP BY ALL
HAVING conflicting_hits > 0

-- uses: article_names
SELECT a.entity_norm AS node, b.entity_norm AS neighbour, count(*) AS shared,
       sum(1 / (a.names - 1)) AS discounted
FROM (SELECT *, count(*) OVER (PARTITION BY gkgrecordid) AS names FROM article_names) a
JOIN article_names b ON a.gkgrecordid = b.gkgrecordid AND a.entity_norm <> b.entity_norm
GROUP BY ALL
HAVING shared >= 2

-- uses: article_hits
SELECT d, count(*) AS hits FROM article_hits GROUP BY d

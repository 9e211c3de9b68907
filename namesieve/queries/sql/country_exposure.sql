-- uses: corpus_window, article_hits
SELECT upper(split_part(place, '#', 3)) AS country_code,
       count(DISTINCT gkgrecordid) AS articles,
       count(DISTINCT gkgrecordid) FILTER (sanction_id IS NOT NULL) AS hit_articles,
       count(DISTINCT sanction_id) AS parties,
       hit_articles / articles AS hit_share
FROM (SELECT DISTINCT gkgrecordid, unnest(string_split(locations, ';')) AS place FROM corpus_window)
LEFT JOIN (SELECT DISTINCT gkgrecordid, sanction_id FROM article_hits) USING (gkgrecordid)
WHERE country_code <> ''
GROUP BY country_code

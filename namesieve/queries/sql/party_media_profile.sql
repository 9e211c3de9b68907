-- uses: numbered_articles, usable_items, resolve_matches
WITH covering AS (
    SELECT sanction_id, source_name, themes, if(isfinite(avg_tone), avg_tone, NULL) AS tone
    FROM (SELECT DISTINCT row_no, sanction_id FROM usable_items JOIN resolve_matches USING (entity_norm))
    JOIN numbered_articles USING (row_no)
    WHERE d >= DATE '2025-07-02'
), leading_themes AS (
    SELECT sanction_id, top_theme
    FROM (SELECT *, unnest(list_distinct(string_split(themes, ';'))) AS top_theme FROM covering)
    WHERE top_theme <> ''
    GROUP BY sanction_id, top_theme
    QUALIFY row_number() OVER (PARTITION BY sanction_id ORDER BY count(*) DESC, top_theme) = 1
)
SELECT sanction_id, count(*) AS article_rows, count(DISTINCT source_name) AS sources,
       round(avg(tone), 9) AS mean_tone, count(*) FILTER (tone < 0) AS negative_rows, top_theme
FROM covering LEFT JOIN leading_themes USING (sanction_id)
GROUP BY ALL

-- uses: name_totals, article_hits
SELECT entity_norm, 1::BIGINT AS lexicon_rows, 1::BIGINT AS vector_rows, count(sanction_id) AS hits
FROM name_totals LEFT JOIN article_hits USING (entity_norm)
GROUP BY entity_norm

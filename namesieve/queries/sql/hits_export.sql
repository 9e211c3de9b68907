-- uses: article_hits
SELECT entity_norm, sanction_id, sanction_name, match_type, distance FROM article_hits

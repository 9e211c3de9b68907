-- uses: article_hits, mentions_top, mentions_daily
SELECT 'v_gkg_entities_rows' AS view_name, count(*) AS row_count FROM entity_mentions
UNION ALL SELECT 'v_sanction_names', count(*) FROM name_dictionary
UNION ALL SELECT 'v_matches_vector', count(*) FROM match_vector
UNION ALL SELECT 'v_matches_exact', count(*) FROM match_exact
UNION ALL SELECT 'v_gkg_sanctions_hits', count(*) FROM article_hits
UNION ALL SELECT 'v_sanction_mentions_top', count(*) FROM mentions_top
UNION ALL SELECT 'v_sanction_mentions_daily', count(*) FROM mentions_daily

-- uses: list_items, name_dictionary
SELECT entity_norm, id AS sanction_id,
       if(contains(entity_norm, ' '), 'short_token', 'one_token') AS reason,
       count(*) AS mentions, count(DISTINCT gkgrecordid) AS articles
FROM list_items JOIN (SELECT DISTINCT id, norm_name FROM name_dictionary) ON norm_name = entity_norm
WHERE d >= DATE '2025-07-02' AND is_one_line AND NOT SCREENABLE(entity_norm)
    AND regexp_matches(entity_norm, '[a-z0-9]')
GROUP BY ALL

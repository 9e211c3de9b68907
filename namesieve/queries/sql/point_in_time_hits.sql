-- uses: entity_mentions, watchlist_history, name_dictionary, change_spellings, watchlist_merge
WITH spellings AS (
    SELECT id, NULL AS change_id, norm_name FROM name_dictionary
    UNION
    SELECT id, change_id, norm_name FROM change_spellings
), tallies AS (
    SELECT d, entity_norm, count(*) AS mentions FROM entity_mentions GROUP BY ALL
)
SELECT DISTINCT d, entity_norm, s.id AS sanction_id, mentions,
       s.id IN (SELECT id FROM watchlist_merge) AS still_listed
FROM tallies
JOIN spellings s ON s.norm_name = entity_norm
JOIN watchlist_history v ON v.id = s.id AND v.change_id IS NOT DISTINCT FROM s.change_id
WHERE coalesce(valid_from <= d::TIMESTAMP, true) AND coalesce(valid_to > d::TIMESTAMP, true)

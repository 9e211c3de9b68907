-- uses: normalize_names, name_dictionary, trigram_counts
WITH asked AS (
    SELECT DISTINCT name_key AS entity_norm FROM normalize_names WHERE trim(name_key, ' ') <> ''
)
SELECT request_id, name_key, sanction_id, sanction_name,
       coalesce(match_type, 'none') AS match_type, coalesce(1 - distance, 0) AS risk_score
FROM normalize_names LEFT JOIN RESOLVED(asked, name_dictionary) ON entity_norm = name_key

-- uses: hosted_distances, name_dictionary
SELECT entity_norm,
       row_number() OVER (PARTITION BY entity_norm ORDER BY distance, id)::INT AS party_rank,
       id AS sanction_id, original_name AS sanction_name, distance
FROM (
    FROM hosted_distances JOIN name_dictionary ON norm_name = content
    WHERE distance <= 0.22
    QUALIFY row_number() OVER (PARTITION BY entity_norm, id ORDER BY distance, original_name) = 1
)
QUALIFY party_rank <= 3

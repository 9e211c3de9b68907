-- uses: hosted_distances, name_dictionary
WITH scored AS NOT MATERIALIZED (
    SELECT entity_norm, id AS sanction_id, original_name AS sanction_name, schema, program_ids,
           distance
    FROM hosted_distances JOIN name_dictionary ON norm_name = content
), third AS (
    SELECT entity_norm, min(distance, 3)[-1] AS reach FROM scored GROUP BY entity_norm
)
SELECT entity_norm,
       row_number() OVER (
           PARTITION BY entity_norm
           ORDER BY distance, sanction_id, sanction_name, schema NULLS FIRST, program_ids NULLS FIRST
       )::INT AS neighbour_rank,
       sanction_id, sanction_name, schema, program_ids, distance
FROM scored JOIN third USING (entity_norm)
WHERE distance <= reach
QUALIFY neighbour_rank <= 3

-- The resolved matches between the names in $1 and dictionary $2.
WITH both_kinds AS (
    SELECT *, 'vector' AS match_type FROM NEAREST_ROWS($1, $2) WHERE distance <= 0.22
    UNION ALL
    SELECT entity_norm, id, original_name, schema, program_ids, 0, 'exact'
    FROM $1 JOIN $2 ON norm_name = entity_norm
)
SELECT * FROM BEST_MATCHES(both_kinds)

-- The three rows of dictionary $2 nearest to each name in $1, by trigram counts.
WITH texts AS (
    SELECT DISTINCT norm_name FROM $2 WHERE trim(norm_name, ' ') <> ''
), name_counts AS MATERIALIZED (
    FROM trigram_counts SEMI JOIN $1 ON entity_norm = content
), text_counts AS MATERIALIZED (
    FROM trigram_counts SEMI JOIN texts ON norm_name = content
), overlapping AS (
    SELECT a.content AS entity_norm, b.content AS norm_name,
           round(1 - sum(a.n * b.n) / sqrt(a.squares * b.squares), 9) AS distance
    FROM name_counts a JOIN text_counts b USING (position)
    GROUP BY a.content, b.content, a.squares, b.squares
), third AS (
    SELECT entity_norm, min(distance, 3)[3] AS reach
    FROM $1 LEFT JOIN overlapping USING (entity_norm)
    GROUP BY entity_norm
), near AS (
    SELECT entity_norm, norm_name, distance
    FROM overlapping JOIN third USING (entity_norm)
    WHERE distance <= reach
    UNION ALL
    -- A name that shares trigrams with fewer than three texts is at distance 1 from the rest.
    SELECT entity_norm, norm_name, coalesce(distance, 1)
    FROM third JOIN texts ON reach IS NULL LEFT JOIN overlapping USING (entity_norm, norm_name)
)
SELECT entity_norm, id AS sanction_id, original_name AS sanction_name, schema, program_ids, distance
FROM near JOIN $2 USING (norm_name)
QUALIFY 3 >= row_number() OVER (
    PARTITION BY entity_norm
    ORDER BY distance, id, original_name, schema NULLS FIRST, program_ids NULLS FIRST
)

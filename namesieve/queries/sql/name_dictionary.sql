-- uses: explode_aliases
SELECT *, KEY(original_name) AS norm_name
FROM (
    SELECT id, schema, program_ids, dataset, name AS original_name FROM watchlist
    UNION ALL
    FROM explode_aliases
)

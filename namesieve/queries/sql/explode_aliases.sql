SELECT *
FROM (
    SELECT id, schema, program_ids, dataset, STRIP(piece) AS alias
    FROM (SELECT *, unnest(regexp_split_to_array(aliases, '[;|]')) AS piece FROM watchlist)
)
WHERE alias <> ''

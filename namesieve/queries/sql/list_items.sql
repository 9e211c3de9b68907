-- uses: numbered_articles
SELECT *, KEY(entity_raw) AS entity_norm, NOT contains(entity_raw, chr(10)) AS is_one_line
FROM (
    SELECT *, split_part(item, ',', 1) AS entity_raw
    FROM (
        SELECT row_no, gkgrecordid, d, dt, url, source_name, entity_type,
               unnest(items) AS item, generate_subscripts(items, 1) - 1 AS item_no
        FROM (
            SELECT *, 'person' AS entity_type, string_split(persons, ';') AS items
            FROM numbered_articles
            UNION ALL
            SELECT *, 'org', string_split(orgs, ';') FROM numbered_articles
        )
    )
)

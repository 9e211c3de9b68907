-- uses: news_feed_ingest
WITH items AS (
    SELECT line_id, split_part(unnest(string_split(concat_ws(';', persons, orgs), ';')), ',', 1) AS printed
    FROM news_feed_ingest
    WHERE status = 'ok'
), keyed AS (
    SELECT line_id, KEY(printed) AS entity_norm FROM items WHERE NOT contains(printed, chr(10))
)
SELECT * FROM keyed WHERE SCREENABLE(entity_norm)

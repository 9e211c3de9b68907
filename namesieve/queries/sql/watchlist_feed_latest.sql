-- uses: watchlist_feed_ingest
SELECT id, schema, name, aliases, program_ids, dataset, published_on
FROM watchlist_feed_ingest
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY dataset, id ORDER BY published_on DESC, line_id DESC) = 1

-- uses: news_feed_ingest
SELECT parsed.* EXCLUDE (line_id, status), line_id, received_at
FROM news_feed_ingest parsed JOIN news_feed_lines USING (line_id)
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY gkgrecordid ORDER BY received_at DESC, line_id DESC) = 1

-- uses: corpus_window, latest_feed_articles
SELECT *
FROM (
    SELECT *, 'kept' AS origin
    FROM corpus_window ANTI JOIN latest_feed_articles USING (gkgrecordid)
    UNION ALL
    SELECT * EXCLUDE (line_id, received_at),
           if(gkgrecordid IN (SELECT gkgrecordid FROM corpus_window), 'updated', 'inserted')
    FROM latest_feed_articles
)
WHERE d >= DATE '2025-07-05'

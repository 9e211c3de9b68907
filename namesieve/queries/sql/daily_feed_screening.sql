-- uses: usable_items, feed_mentions, name_dictionary, edited_dictionary, trigram_counts
WITH runs AS (
    SELECT run, DATE '2025-09-30' + run::INT AS run_date FROM range(4) AS days(run)
), winners AS MATERIALIZED (
    SELECT run, line_id, gkgrecordid, d
    FROM runs, news_feed_ingest JOIN news_feed_lines USING (line_id)
    WHERE status = 'ok' AND run > 0 AND (received_at::DATE <= run_date OR run = 3)
    QUALIFY 1 = row_number() OVER (PARTITION BY run, gkgrecordid ORDER BY received_at DESC, line_id DESC)
), stored AS (
    SELECT gkgrecordid, d, entity_norm FROM usable_items
    UNION SELECT gkgrecordid, d, NULL FROM news_articles
), corpora AS MATERIALIZED (
    FROM (
        SELECT run, gkgrecordid, d, entity_norm
        FROM (FROM runs, stored) ANTI JOIN winners USING (run, gkgrecordid)
        UNION ALL
        SELECT run, gkgrecordid, d, entity_norm FROM winners LEFT JOIN feed_mentions USING (line_id)
    ) JOIN runs USING (run)
    WHERE d >= run_date - 90
), lexicon AS (
    SELECT DISTINCT entity_norm FROM corpora WHERE entity_norm IS NOT NULL
), matches AS (
    SELECT false AS is_edited, * FROM RESOLVED(lexicon, name_dictionary)
    UNION ALL
    SELECT true, * FROM RESOLVED(lexicon, edited_dictionary)
), alerts AS MATERIALIZED (
    SELECT run, gkgrecordid, sanction_id, max(1 - distance) AS score
    FROM corpora JOIN matches USING (entity_norm)
    WHERE is_edited = (run > 1)
    GROUP BY ALL
)
SELECT run_date, gkgrecordid, sanction_id,
       CASE WHEN old_score IS NULL THEN 'raised' WHEN new_score IS NOT NULL THEN 'rescored'
            WHEN is_present THEN 'withdrawn' ELSE 'expired' END AS outcome,
       old_score, new_score
FROM (SELECT run + 1 AS run, gkgrecordid, sanction_id, score AS old_score FROM alerts)
FULL JOIN (SELECT * RENAME (score AS new_score) FROM alerts) USING (run, gkgrecordid, sanction_id)
JOIN runs USING (run)
LEFT JOIN (SELECT DISTINCT run, gkgrecordid, true AS is_present FROM corpora) USING (run, gkgrecordid)
WHERE run > 0 AND old_score IS DISTINCT FROM new_score

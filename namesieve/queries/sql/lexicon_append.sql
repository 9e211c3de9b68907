-- uses: grown_lexicon, lexicon_delta
SELECT entity_norm, entity_norm IN (FROM lexicon_delta) AS is_new, count(*) AS stored_rows
FROM grown_lexicon
GROUP BY entity_norm

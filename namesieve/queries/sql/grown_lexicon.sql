-- uses: lexicon_delta
SELECT entity_norm FROM entity_lexicon UNION ALL SELECT entity_norm FROM lexicon_delta

-- uses: lexicon_delta, trigram_vectors
SELECT entity_norm, counts FROM lexicon_delta JOIN trigram_vectors ON content = entity_norm

-- uses: entity_mentions
SELECT entity_norm FROM entity_mentions EXCEPT SELECT entity_norm FROM entity_lexicon

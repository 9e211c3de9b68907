-- uses: entity_mentions
SELECT DISTINCT gkgrecordid, entity_norm FROM entity_mentions

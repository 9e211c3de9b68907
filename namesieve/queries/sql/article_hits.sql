-- uses: entity_mentions, resolve_matches
SELECT * FROM entity_mentions JOIN resolve_matches USING (entity_norm)

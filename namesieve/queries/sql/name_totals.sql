-- uses: entity_mentions
SELECT entity_norm, count(*) AS mentions, min(d) AS first_seen, max(d) AS last_seen
FROM entity_mentions
GROUP BY ALL

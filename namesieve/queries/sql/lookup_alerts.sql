-- uses: entity_mentions
SELECT request_id, entity_norm, count(*) AS mentions, min(d) AS first_seen, max(d) AS last_seen
FROM lookup_requests JOIN entity_mentions ON entity_norm = KEY(name)
WHERE d - requested_at::DATE BETWEEN 1 AND 7
GROUP BY ALL

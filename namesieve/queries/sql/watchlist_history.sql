-- uses: watchlist_scan
SELECT DISTINCT *, NULL::BIGINT AS change_id, NULL::TIMESTAMP AS valid_from,
       (SELECT min(changed_at) FROM watchlist_changes c WHERE c.id = w.id) AS valid_to
FROM watchlist_scan w
UNION ALL
SELECT id, schema, name, aliases, program_ids, dataset, change_id, changed_at, valid_to
FROM (
    SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at, change_id) AS valid_to
    FROM (SELECT DISTINCT * FROM watchlist_changes)
)
WHERE op <> 'remove'

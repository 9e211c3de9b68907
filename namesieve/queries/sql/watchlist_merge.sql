-- uses: watchlist_scan
SELECT *, NULL::BIGINT AS change_id FROM watchlist_scan ANTI JOIN watchlist_changes USING (id)
UNION ALL
SELECT id, schema, name, aliases, program_ids, dataset, change_id
FROM watchlist_changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
    AND op <> 'remove'

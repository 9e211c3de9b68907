-- uses: name_dictionary, change_spellings, watchlist_merge
SELECT * FROM name_dictionary ANTI JOIN watchlist_changes USING (id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at)
FROM change_spellings SEMI JOIN watchlist_merge USING (change_id)

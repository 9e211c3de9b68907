-- uses: list_items
SELECT * FROM list_items WHERE is_one_line AND SCREENABLE(entity_norm)
